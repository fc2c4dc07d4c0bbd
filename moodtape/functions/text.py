"""Unicode-aware text expressions. A word is a maximal run of letters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha2,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
)

from moodtape.functions.columns import ColumnLike, to_column

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"


def is_blank(text: ColumnLike) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~coalesce(to_column(text).rlike(NOT_SPACE), lit(False))


def strip(text: ColumnLike) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return regexp_extract(text, rf"(?s){NOT_SPACE}(.*{NOT_SPACE})?", 0)


def truncate_text(text: ColumnLike, max_chars: int | None) -> Column:
    """Truncate the text to ``max_chars`` code points. None disables truncation."""
    text = to_column(text)
    if max_chars is None:
        return text
    # Check the byte length first: octet_length is O(1), while substring scans the text.
    return when(
        octet_length(text) > max_chars, substring(text, 1, max_chars)
    ).otherwise(text)


def matches(text: ColumnLike, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def words(text: ColumnLike, min_length: int = 1) -> Column:
    """Tokenize the text into lowercase words, preserving order. Null text returns null."""
    return matches(lower(text), rf"\p{{L}}{{{min_length},}}")


def full_text() -> Column:
    """Concatenate a post's title and text with a space, treating nulls as empty strings."""
    return concat_ws(" ", coalesce("title", lit("")), coalesce("text", lit("")))


def sha256_digest(*texts: ColumnLike) -> Column:
    """Hash the text columns with SHA-256, distinguishing nulls from empty strings."""
    lengths = [coalesce(octet_length(text), lit(-1)) for text in texts]
    return unhex(sha2(concat_ws(" ", *lengths, *texts), 256))


def _drop_first_char(text: Column) -> Column:
    return substr(text, lit(2))


def capitalized(text: ColumnLike) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(
        upper(truncate_text(text, 1)), lower(_drop_first_char(to_column(text)))
    )


def title_cased(text: ColumnLike) -> Column:
    """Uppercase the first letter of each word, leaving other characters unchanged."""

    def uppercase_first_letter(token: Column) -> Column:
        capitalized_token = concat(
            upper(truncate_text(token, 1)), _drop_first_char(token)
        )
        return when(token.rlike(r"\A\p{L}"), capitalized_token).otherwise(token)

    return array_join(
        transform(matches(text, r"\p{L}+|\P{L}+"), uppercase_first_letter), ""
    )
