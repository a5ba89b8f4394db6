"""Normalize manually curated word lists and apply them to tokens.

The lookup strategy depends on list size. A small list is inlined in the query plan as a hash set,
which avoids a shuffle. A larger list remains a DataFrame and is joined, with identical results.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.numbers import zero_if_null
from chatlake.functions.text import (
    EMOTICON_PATTERN,
    WORD_CHARACTERS,
    is_emoticon,
    split_syllables,
    trim_whitespace,
)

MAX_INLINE_TERMS = 20_000
MIN_TOKEN_LENGTH = 2

# Salt the join key to reduce skew, since one common word may account for a large share of tokens.
_NUM_SALTS = 32


def normalize_term(term_col: str) -> Column:
    """Trim and lowercase a word list entry to match the token format."""
    return F.lower(trim_whitespace(term_col))


def parse_stopword_terms(lines: DataFrame) -> DataFrame:
    """Return the distinct normalized terms in a stopword file, with the line count for each."""
    terms = lines.select(normalize_term("raw_line").alias("term")).filter(
        F.col("term") != ""
    )
    return terms.groupBy("term").agg(F.count("*").alias("line_count"))


def _build_in_predicate(col_name: str, terms: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate. ``Column.isin`` would make one JVM call per term."""
    literals = ", ".join(f"'{term}'" for term in sorted(set(terms)))
    return f"(`{col_name}` IN ({literals}))" if literals else "false"


class WordList:
    """A lookup table keyed by ``term``, also collected into ``inline`` if it is small enough.

    Terms containing characters removed by text cleaning can never match and are excluded.
    """

    def __init__(self, entries: DataFrame, inline_limit: int):
        self.table = entries.filter(
            F.col("term").rlike(rf"\A(?:[{WORD_CHARACTERS} ]+|{EMOTICON_PATTERN})\z")
        )
        head = self.table.limit(inline_limit + 1).collect()
        self.inline = head if len(head) <= inline_limit else None

    def _join(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        salted = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALTS))
        )
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        return salted.join(replicated_lookup, ["term", "_salt"], how).drop("_salt")

    def _with_listed(
        self, df: DataFrame, key_cols: Sequence[str], candidates: DataFrame
    ) -> DataFrame:
        """Add a ``_listed`` array with each row's candidate terms that appear in the word list."""
        matches = self._join(candidates, self.table, "left_semi")
        matches_by_key = matches.groupBy(*key_cols).agg(
            F.collect_set("term").alias("_listed")
        )
        joined = df.join(matches_by_key, list(key_cols), "left")
        return joined.select(
            *df.columns, F.coalesce("_listed", F.array()).alias("_listed")
        )


class Stopwords(WordList):
    """A stopword list built from a ``raw_line`` column. Emoticons are never stopwords.

    The syllables of a compound may be separated by underscores or spaces.
    """

    def __init__(self, lines: DataFrame, inline_limit: int = MAX_INLINE_TERMS):
        term = F.col("term")
        space_separated = F.when(~term.contains(" "), F.translate(term, "_", " "))
        terms = lines.select(normalize_term("raw_line").alias("term")).filter(
            ~is_emoticon("term")
        )
        variants = F.explode(F.array_distinct(F.array(term, space_separated))).alias(
            "term"
        )
        super().__init__(terms.select(variants), inline_limit)

    def drop_from(
        self,
        df: DataFrame,
        tokens_col: str,
        key_cols: Sequence[str],
        min_length: int = MIN_TOKEN_LENGTH,
    ) -> DataFrame:
        """Remove stopwords and short tokens from an array column; ``key_cols`` must identify a row."""
        if self.inline is None:
            df = self._with_listed(
                df, key_cols, df.select(*key_cols, F.explode(tokens_col).alias("term"))
            )
            is_stopword = "array_contains(_listed, word)"
        else:
            is_stopword = _build_in_predicate("word", (row.term for row in self.inline))
        filtered_tokens = F.expr(
            f"filter(`{tokens_col}`, word -> length(word) >= {min_length} AND NOT {is_stopword})"
        )
        return df.withColumn(tokens_col, filtered_tokens).drop("_listed")

    def drop_rows(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``term`` is a stopword or shorter than ``MIN_TOKEN_LENGTH``."""
        df = df.filter(F.length("term") >= MIN_TOKEN_LENGTH)
        if self.inline is None:
            return self._join(df, self.table, "left_anti").select(*df.columns)
        return df.filter(
            ~F.expr(_build_in_predicate("term", (row.term for row in self.inline)))
        )


class Lexicon(WordList):
    """A sentiment lexicon built from ``term`` and ``score`` columns. Duplicates keep the highest score."""

    def __init__(self, entries: DataFrame, inline_limit: int = MAX_INLINE_TERMS):
        valid_entries = entries.dropna(subset=["term", "score"])
        scores = valid_entries.groupBy(normalize_term("term").alias("term")).agg(
            F.max("score").alias("score")
        )
        super().__init__(scores, inline_limit)

    def score(
        self, df: DataFrame, tokens_col: str, key_cols: Sequence[str]
    ) -> DataFrame:
        """Add the ``hits`` count and total ``score`` for a token array; ``key_cols`` must identify a row."""
        if self.inline is None:
            matches = self._join(
                df.select(*key_cols, F.explode(tokens_col).alias("term")),
                self.table,
                "inner",
            )
            totals = matches.groupBy(*key_cols).agg(
                F.count("*").alias("hits"), F.sum("score").alias("score")
            )
            metrics = (zero_if_null(name).alias(name) for name in ("hits", "score"))
            return df.join(totals, list(key_cols), "left").select(*df.columns, *metrics)

        terms_by_score = defaultdict(list, {0: []})
        for term, score in self.inline:
            terms_by_score[score].append(term)
        when_clauses = " ".join(
            f"WHEN {_build_in_predicate('word', terms)} THEN {score}"
            for score, terms in terms_by_score.items()
        )
        is_in_lexicon = _build_in_predicate("word", (row.term for row in self.inline))
        return df.withColumn(
            "_hits", F.expr(f"filter(`{tokens_col}`, word -> {is_in_lexicon})")
        ).select(
            *df.columns,
            F.size("_hits").cast("long").alias("hits"),
            F.expr(
                f"aggregate(_hits, 0L, (sum, word) -> sum + CASE {when_clauses} END)"
            ).alias("score"),
        )


class Compounds(WordList):
    """A compound word dictionary built from an ``entry`` column, stored as space-separated syllables."""

    def __init__(self, entries: DataFrame, inline_limit: int = MAX_INLINE_TERMS):
        terms = entries.select(
            F.array_join(split_syllables("entry"), " ").alias("term")
        )
        super().__init__(terms.filter(F.col("term").contains(" ")), inline_limit)

    def join_in(
        self, df: DataFrame, tokens_col: str, key_cols: Sequence[str]
    ) -> DataFrame:
        """Merge tokens in an array column into compounds using left-to-right longest matching."""
        if self.inline is None:
            df = self._with_listed(df, key_cols, self._runs(df, tokens_col, key_cols))
            longest_first = F.sort_array("_listed", asc=False)
            alternation = F.array_join(F.array_append(longest_first, "[^ ]+"), "|")
        else:
            branches = _build_prefix_branches({row.term for row in self.inline})
            alternation = F.lit("|".join([*branches, "[^ ]+"]))
        word_pattern = F.concat(F.lit("(?:"), alternation, F.lit(")(?![^ ])"))
        merged_tokens = F.regexp_extract_all(
            F.array_join(tokens_col, " "), word_pattern, 0
        )
        return df.withColumn(tokens_col, merged_tokens).drop("_listed")

    def _runs(
        self, df: DataFrame, tokens_col: str, key_cols: Sequence[str]
    ) -> DataFrame:
        """Generate token n-grams for each entry length in the dictionary."""
        lengths = self.table.agg(F.collect_set(F.size(F.split("term", " ")))).scalar()
        ngrams = F.transform(
            tokens_col,
            lambda _, i: F.array_join(F.slice(tokens_col, i + 1, "_length"), " "),
        )
        return df.withColumn("_length", F.explode(lengths)).select(
            *key_cols, F.explode(ngrams).alias("term")
        )


def _build_prefix_branches(phrases: Iterable[str], depth: int = 3) -> list[str]:
    """Build longest-match-first regex branches for phrases of at least ``depth`` characters.

    Branches form a prefix trie, so each match tries only a few phrases instead of all of them.
    """
    if depth == 0:
        return sorted(phrases, reverse=True)
    suffixes_by_prefix = defaultdict(list)
    for phrase in sorted(phrases):
        suffixes_by_prefix[phrase[0]].append(phrase[1:])
    return [
        f"{prefix}(?:{'|'.join(_build_prefix_branches(suffixes, depth - 1))})"
        for prefix, suffixes in suffixes_by_prefix.items()
    ]
