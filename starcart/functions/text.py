"""Unicode-aware text normalisation and term extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    isnotnull,
    lit,
    lower,
    reflect,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# Spark SQL has no Unicode normalisation, but it ships ICU for its collations. Calling ICU avoids
# sending full review texts to Python workers.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def _normalize(text: Column | str, method: str) -> Column:
    use_compatibility_forms = lit(False)
    return when(
        isnotnull(text),
        reflect(lit(_NORMALIZER_CLASS), lit(method), text, use_compatibility_forms),
    )


def normalized_text_key(text: Column | str) -> Column:
    """Build a match key that ignores differences in case, accents, spacing and Unicode form."""
    unaccented = regexp_replace(_normalize(text, "decompose"), r"\p{M}+", "")
    return trim(regexp_replace(lower(unaccented), r"\s+", " "))


def extract_terms(text: Column | str) -> Column:
    """Extract the distinct alphabetic tokens in a text, lowercased and NFC-normalised."""
    normalized = lower(_normalize(text, "compose"))
    return array_distinct(regexp_extract_all(normalized, lit(r"\p{L}+"), 0))
