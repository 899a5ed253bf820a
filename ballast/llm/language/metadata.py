"""Column expressions that extract language signals from HTML markup and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    trim,
    when,
)

from ballast.functions.expressions import map_lookup

# Top-level domains (TLDs) of countries with one dominant language, keyed by language code.
COUNTRY_SUFFIXES = {
    "ar": "ae dz eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au edu gov ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr mc sn",
    "he": "il",
    "hu": "hu",
    "id": "id",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

_ROOT_LANGUAGE = r"""(?i)<html(?:\s[^<>]*?)?\s(?:xml:)?lang\s*+=\s*+["']?\s*+([\w-]+)"""
_META_LANGUAGE = r"""(?i)<meta(?=[^<>]*?=\s*+["']?(?:content-language|og:locale)["'\s/>])[^<>]*?\scontent\s*+=\s*+["']?([\w-]+)"""
_HOST = r"^(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:]*)"
_SECOND_LEVEL_SUFFIX = r"^(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"


def markup_language(html: Column) -> Column:
    """Extract the language tag from the root element, falling back to meta elements; null if none is declared."""
    declarations = (
        regexp_extract(html, pattern, 1) for pattern in (_ROOT_LANGUAGE, _META_LANGUAGE)
    )
    return coalesce(*(nullif(tag, lit("")) for tag in declarations))


def primary_language(tag: Column) -> Column:
    """Extract the primary language subtag, e.g. 'de' from 'DE-at'; null if the tag does not identify a language."""
    code = regexp_extract(lower(tag), r"^\s*+([a-z]{2,3})(?:[-_\s]|$)", 1)
    return when(~code.isin("", "mis", "mul", "und", "zxx"), code)


def extract_host(url: Column) -> Column:
    """Extract the lowercased host from a URL. A bare name, such as a source name, is treated as the host."""
    return regexp_extract(lower(trim(url)), _HOST, 1)


def extract_domain(host: Column) -> Column:
    """Extract the registered domain from a host, e.g. 'example.com' or 'example.co.uk'."""
    last_two_labels = substring_index(host, ".", -2)
    return when(
        last_two_labels.rlike(_SECOND_LEVEL_SUFFIX), substring_index(host, ".", -3)
    ).otherwise(last_two_labels)


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain from a host; an empty string if the host has no dot."""
    return when(host.contains("."), substring_index(host, ".", -1)).otherwise("")


def country_language(tld: Column) -> Column:
    """Look up the dominant language for a country's TLD; null for unmapped TLDs."""
    return map_lookup(
        tld,
        {
            suffix: language
            for language, suffixes in COUNTRY_SUFFIXES.items()
            for suffix in suffixes.split()
        },
    )
