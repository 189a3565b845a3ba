"""Token-based matching of phrases to the names that contain all their words."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.functions.sql import named_columns, text
from larder.operators.joins import join_lookup
from larder.runtime import materialise, stage

_WORD_PATTERN = text(r"[\p{L}\p{M}\p{N}]+")


def word_set_expr(column: str) -> str:
    """Return a SQL expression for the distinct lowercase words (runs of letters, marks and numbers)."""
    return f"array_distinct(regexp_extract_all(lower({column}), {_WORD_PATTERN}, 0))"


def match_shortest_names(
    phrases: DataFrame, names: DataFrame, key: str, name_column: str
) -> DataFrame:
    """For each distinct `phrase`, return the `key` of the shortest name containing all its words.

    Length is the number of distinct words, and ties are broken by lowest key. Phrases with no words
    or no match are dropped. Names with the same words from the phrase vocabulary are deduplicated
    first, and each phrase is compared only with names that contain its rarest word.
    """
    phrase_tokens = _tokenise_phrases(phrases)
    candidates = (
        _reduced(names, key, name_column, phrase_tokens)
        .groupBy("words")
        .agg(*named_columns(entry="min(entry)"))
    )
    return (
        _match_phrases(phrase_tokens, candidates)
        .groupBy("phrase")
        .agg(*named_columns(**{key: f"min(entry).{key}"}))
    )


def match_longest_phrases(
    phrases: DataFrame, names: DataFrame, key: str, name_column: str
) -> DataFrame:
    """For each `key`, return the longest of the distinct phrases whose words are all in its name.

    Length is the number of distinct words, and ties are broken by the sort order of `phrase`.
    Names with no match are dropped.
    """
    phrase_tokens = _tokenise_phrases(phrases)
    name_tokens = stage(_reduced(names, key, name_column, phrase_tokens))
    matches = _match_phrases(
        phrase_tokens, name_tokens.select("words").distinct()
    ).groupBy("words")
    longest = matches.agg(
        *named_columns(phrase="min(struct(-size(needed), phrase)).phrase")
    )
    return join_lookup(name_tokens, longest, ["words"]).select(f"entry.{key}", "phrase")


def _tokenise_phrases(phrases: DataFrame) -> DataFrame:
    tokenised = phrases.selectExpr("phrase", f"{word_set_expr('phrase')} AS needed")
    return tokenised.selectExpr("*", "explode(needed) AS word")


def _reduced(
    names: DataFrame, key: str, name_column: str, phrase_tokens: DataFrame
) -> DataFrame:
    """Return each name's word count and key as `entry`, with its `words` that occur in any phrase."""
    tokenised = names.selectExpr(key, f"{word_set_expr(name_column)} AS words")
    with_sort_key = tokenised.selectExpr(
        f"struct(size(words) AS length, {key}) AS entry", "words"
    )
    exploded = with_sort_key.selectExpr("entry", "explode(words) AS word")
    in_vocabulary = join_lookup(
        exploded, phrase_tokens.select("word").distinct(), ["word"], "left_semi"
    )
    return in_vocabulary.groupBy("entry").agg(
        *named_columns(words="sort_array(collect_set(word))")
    )


def _match_phrases(phrase_tokens: DataFrame, names: DataFrame) -> DataFrame:
    """Join each phrase to every row of `names` whose `words` include all of the phrase's words."""
    postings = materialise(names.selectExpr("*", "explode(words) AS word"))
    word_counts = postings.groupBy("word").agg(*named_columns(names="count(*)"))
    rarest_words = (
        join_lookup(phrase_tokens, word_counts, ["word"], "left")
        .groupBy("phrase", "needed")
        .agg(*named_columns(word="min_by(word, struct(coalesce(names, 0), word))"))
    )
    return join_lookup(postings, rarest_words, ["word"]).where(
        "size(array_except(needed, words)) = 0"
    )
