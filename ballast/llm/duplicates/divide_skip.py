"""T-occurrence search in the inverted index of one tile, using DivideSkip (Li, Lu and Lu, 2008).

A query matches documents that appear in at least T of its posting lists, which are split into long and short lists.
The short lists are merged with a heap, skipping documents that could not reach T even if they appeared in every long
list. Only the remaining candidates are looked up in the long lists by binary search.
"""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np

from ballast.llm.batches import concat_ranges, lengths_to_offsets, run_starts

# Cost of one binary search step, relative to merging one entry.
PROBE_COST = 0.7
# Once the heap finds a candidate, overlaps are counted in bulk for this many documents, starting at the candidate.
MERGE_WINDOW = 256


class InvertedIndex:
    """An inverted index over shingle sets, where each set's position is its document id.

    Shingles that occur in exactly the same documents, such as those of a shared passage, share one weighted posting
    list. The lists are numbered from longest to shortest and stored contiguously.
    """

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        self._documents = len(shingle_sets)
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles, kind="stable")
        doc_ids = np.repeat(
            np.arange(len(shingle_sets)),
            [len(shingle_set) for shingle_set in shingle_sets],
        )[order]
        starts = run_starts(shingles[order])
        lengths = np.diff(starts, append=len(doc_ids))

        # Deduplicate posting lists by signature: the sum of a random hash for each of their documents.
        doc_hashes = np.random.PCG64(0).random_raw(len(shingle_sets))
        shared_lists = np.flatnonzero(lengths > 1)
        signatures = np.add.reduceat(doc_hashes[doc_ids], starts)[shared_lists]
        _, first_indices, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        longest_first = np.argsort(-lengths[shared_lists[first_indices]], kind="stable")
        unique_lists = shared_lists[first_indices][longest_first]

        self._weights = weights[longest_first]
        self._lengths = lengths[unique_lists]
        self._ends = np.cumsum(self._lengths)
        self._entries = doc_ids[concat_ranges(starts[unique_lists], self._lengths)]
        entry_list_ids = np.repeat(np.arange(len(unique_lists)), self._lengths)
        self._keys = entry_list_ids * self._documents + self._entries
        self._lists_by_document = entry_list_ids[
            np.argsort(self._entries, kind="stable")
        ]
        self._document_offsets = lengths_to_offsets(
            np.bincount(self._entries, minlength=len(shingle_sets))
        )

    def search(
        self, query_id: int, wanted: np.ndarray, required: np.ndarray
    ) -> np.ndarray:
        """Return the documents in the `wanted` mask that meet their `required` shingle overlap with `query_id`."""
        list_ids = self._lists_by_document[
            self._document_offsets[query_id] : self._document_offsets[query_id + 1]
        ]
        eligible_ids = np.flatnonzero(wanted)
        matches = [eligible_ids[:0]]
        if not len(list_ids) or not len(eligible_ids):
            return matches[0]

        # With fewer eligible documents, each long list needs fewer probes, so more lists are treated as long.
        threshold = int(required[eligible_ids].min())
        probe_fraction = len(eligible_ids) / (self._documents - eligible_ids[0])
        long_weight_limit = threshold / (
            PROBE_COST * probe_fraction * math.log2(self._lengths[list_ids[0]]) + 1
        )
        num_long_lists = np.searchsorted(
            np.cumsum(self._weights[list_ids]), long_weight_limit
        )
        long_lists = list_ids[:num_long_lists]
        short_lists = list_ids[num_long_lists:]
        long_weight = int(self._weights[long_lists].sum())

        for doc_ids, overlaps in self._merge_skip(
            short_lists, threshold - long_weight, eligible_ids[0]
        ):
            is_candidate = wanted[doc_ids] & (
                overlaps + long_weight >= required[doc_ids]
            )
            candidates = doc_ids[is_candidate]
            matches.append(
                candidates[
                    overlaps[is_candidate] + self._probe(long_lists, candidates)
                    >= required[candidates]
                ]
            )
        return np.concatenate(matches)

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, min_doc_id: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (document ids, overlaps) windows covering every document from `min_doc_id` on that reaches `threshold`.

        Lists are popped from the heap until their total weight reaches the threshold. The last head popped is the
        pivot. Earlier documents appear in too few lists to qualify, so all popped lists skip to the pivot.
        """
        heap = self._heads(list_ids, self._seek(list_ids, min_doc_id))
        heapq.heapify(heap)
        while True:
            popped, popped_weight = [], 0
            while popped_weight < threshold:
                if not heap:
                    return
                pivot, list_id, weight = heapq.heappop(heap)
                popped.append(list_id)
                popped_weight += weight
            window_end = min(pivot + MERGE_WINDOW, self._documents)
            while heap and heap[0][0] < window_end:
                popped.append(heapq.heappop(heap)[1])

            popped_ids = np.array(popped)
            starts = self._seek(popped_ids, pivot)
            ends = self._seek(popped_ids, window_end)
            entries = self._entries[concat_ranges(starts, ends - starts)]
            overlaps = np.bincount(
                entries, np.repeat(self._weights[popped_ids], ends - starts), window_end
            )
            yield np.arange(pivot, window_end), overlaps[pivot:]
            for head in self._heads(popped_ids, ends):
                heapq.heappush(heap, head)

    def _probe(self, list_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Sum the weights of the given lists that contain each document, using binary search."""
        keys = list_ids[:, None] * self._documents + doc_ids
        return self._weights[list_ids] @ (
            self._keys.take(np.searchsorted(self._keys, keys), mode="clip") == keys
        )

    def _seek(self, list_ids: np.ndarray, doc_id: int) -> np.ndarray:
        """Return the position of each list's first entry >= `doc_id`, or the list's end if there is none."""
        return np.searchsorted(self._keys, list_ids * self._documents + doc_id)

    def _heads(
        self, list_ids: np.ndarray, positions: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return (next document id, list id, weight) for each list that is not exhausted."""
        has_next = positions < self._ends[list_ids]
        list_ids = list_ids[has_next]
        doc_ids = self._entries[positions[has_next]]
        return list(
            zip(
                doc_ids.tolist(),
                list_ids.tolist(),
                self._weights[list_ids].tolist(),
                strict=True,
            )
        )
