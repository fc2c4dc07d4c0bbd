"""Tagging posts with the coins they mention."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    lower,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from moodtape.functions.columns import once
from moodtape.functions.text import full_text, words
from moodtape.operators.word_lookup import MAX_INLINE_ENTRIES, WordLookup

TAGGED_COLUMNS = ["title", "text", "subreddit"]


class CoinTagger:
    """Matches posts against a table of ``coin``, ``priority`` and ``aliases``.

    A coin matches if its name is the post's subreddit, or if one of its aliases appears in the
    title or text delimited by plain spaces or string boundaries, so ``btc,`` and ``$btc`` do not
    match. Posts are lowercased before matching, and a subreddit never matches an alias.
    """

    def __init__(self, coins: DataFrame, inline_entries: int = MAX_INLINE_ENTRIES):
        def build_pattern(word: Column, phrase: Column) -> Column:
            entry = struct("priority", "coin", phrase.alias("phrase"))
            return struct(word.alias("word"), entry.alias("entry"))

        # A multi-word alias is looked up by one token, then checked against the full phrase.
        def build_alias_pattern(alias: Column) -> Column:
            phrase = when(alias.contains(" "), _pad(alias)).otherwise("")
            return build_pattern(array_max(split(alias, " ")), phrase)

        aliases = F.filter(coalesce("aliases", array()), _can_match)
        subreddit_pattern = build_pattern(_subreddit_token(col("coin")), lit(""))
        patterns = array_append(
            transform(aliases, build_alias_pattern), subreddit_pattern
        )
        valid_coins = coins.where(col("coin").isNotNull())
        self._clues = WordLookup(valid_coins.select(inline(patterns)), inline_entries)

    def tag(self, posts: DataFrame) -> DataFrame:
        """Add ``coin``: the matching coin with the lowest ``priority`` value, or null."""
        return self._summarize_matches(
            posts, "coin", lambda matches: array_min(matches)["coin"]
        )

    def tagged(self, posts: DataFrame) -> DataFrame:
        """Add ``coin`` and drop unmatched posts."""
        return self.tag(posts).where(col("coin").isNotNull())

    def mentions(self, posts: DataFrame) -> DataFrame:
        """Add ``coins``: the distinct matching coins, in priority order."""
        return self._summarize_matches(
            posts, "coins", lambda matches: array_distinct(sort_array(matches)["coin"])
        )

    def _summarize_matches(
        self,
        posts: DataFrame,
        output_column: str,
        summarize: Callable[[Column], Column],
    ) -> DataFrame:
        searchable_posts = posts.withColumn("_search", _pad(lower(full_text())))
        tokens = split(
            concat_ws("", "_search", _subreddit_token(lower("subreddit"))), " "
        )
        matches = F.filter(
            array_distinct("_clues"),
            lambda entry: col("_search").contains(entry["phrase"]),
        )
        return (
            self._clues.attach(searchable_posts, tokens, "_clues")
            .withColumn(output_column, once(summarize(matches)))
            .drop("_search", "_clues")
        )


def _can_match(alias: Column) -> Column:
    return (alias != "") & (alias == lower(alias))


def _subreddit_token(name: Column) -> Column:
    """Encode a subreddit as one lookup token. Uppercase avoids collisions with lowercased text."""
    return concat(lit("R/"), replace(name, lit(" "), lit("S")))


def _pad(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def coin_words(coins: DataFrame) -> DataFrame:
    """Tokenize all coin names and aliases into one ``word`` per row."""
    return coins.select(explode(words(concat_ws(" ", "coin", "aliases"))).alias("word"))
