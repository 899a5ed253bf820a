"""Extract the main text of crawled pages in a single pass, without a shuffle."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join

from ballast.llm.batches import make_batch_udf
from ballast.llm.frames import text_or_empty
from ballast.llm.pages.tag_paths import THRESHOLD, main_blocks


def extract_main_text(
    pages: DataFrame, threshold: float = THRESHOLD, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with the article and headline, excluding menus, notices, ads, forms, scripts and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines;
    `<br>` ends a block. `threshold` is the inclusive minimum score for a tag path, as a fraction of the best score.
    There is no limit on page length or nesting depth. Null, empty and boilerplate-only pages produce an empty string.
    Duplicate rows are preserved, and empty input returns no rows. An existing `text` column is overwritten, and all
    other columns pass through.
    """
    extract_udf = make_batch_udf(
        partial(_extract_batch, threshold=threshold), "array<string>"
    )
    return pages.withColumn(
        "text", array_join(extract_udf(text_or_empty(html_column)), "\n")
    )


def _extract_batch(pages: pa.Array, threshold: float) -> pa.Array:
    return pa.array(
        [main_blocks(markup, threshold) for markup in pages.to_pylist()],
        pa.list_(pa.string()),
    )
