"""Extract tokens, emoticons and URLs from chat text. All functions process the full text in linear time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlake.functions.numbers import ColumnOrName, to_column

# Patterns for whitespace, word characters, URLs and emoticons. The character classes are explicit
# because \s and \w match only ASCII in Java regexes.
WHITESPACE_CHARACTERS = r"\p{Z}\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x{85}"
WORD_CHARACTERS = r"\p{L}\p{N}_"
URL_PATTERN = rf"(?:https?://|www\.)[^{WHITESPACE_CHARACTERS}]+"
EMOTICON_PATTERN = r"=[()]+|:\)|:\(|<3|\?{2,}|!{2,}"

# These lookaheads reject most characters with a single check, which halves tokenization time.
_URL_OR_EMOTICON_LOOKAHEAD = "(?=[hw=:<?!])"
_NON_LETTER_LOOKAHEAD = r"(?=[^\p{L} ])"


def _find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lowercase_text(text: ColumnOrName) -> Column:
    """Lowercase the text, treating null as empty. Accents and Unicode normalization form are preserved."""
    return F.lower(F.coalesce(text, F.lit("")))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A[{WHITESPACE_CHARACTERS}]+|(?<![{WHITESPACE_CHARACTERS}])[{WHITESPACE_CHARACTERS}]++\z",
        "",
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return to_column(text).isNull() | ~to_column(text).rlike(
        f"[^{WHITESPACE_CHARACTERS}]"
    )


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest, a fixed-size key for equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def urls(text: ColumnOrName) -> Column:
    """Extract lowercased URLs from the text. Each URL extends to the next whitespace."""
    return _find_all(lowercase_text(text), URL_PATTERN)


def remove_urls(text: ColumnOrName) -> Column:
    """Lowercase the text and remove its URLs."""
    return F.regexp_replace(lowercase_text(text), URL_PATTERN, "")


def extract_url_host(url: ColumnOrName) -> Column:
    """Extract the host of a lowercase URL, without ``www.`` or trailing dots; empty if there is no host."""
    host = F.regexp_extract(url, r"\A(?:https?://)?(?:www\.)?([a-z0-9.-]*)", 1)
    return F.rtrim(host, F.lit("."))


def emoticons(text: ColumnOrName) -> Column:
    """Extract emoticons outside URLs in order of appearance, including those attached to a word."""
    return _find_all(remove_urls(text), EMOTICON_PATTERN)


def is_emoticon(token: ColumnOrName) -> Column:
    """Check whether the token is exactly one emoticon."""
    return to_column(token).rlike(rf"\A(?:{EMOTICON_PATTERN})\z")


def raw_tokens(text: ColumnOrName) -> Column:
    """Tokenize text into an ordered, unfiltered array of lowercase words and emoticons; never null.

    URLs are removed and emoticons become separate tokens. Other punctuation is stripped without
    inserting a space, so ``e-mail`` is one token.
    """
    spaced_text = F.regexp_replace(
        lowercase_text(text),
        f"{_URL_OR_EMOTICON_LOOKAHEAD}(?:{URL_PATTERN}|({EMOTICON_PATTERN}))",
        " $1 ",
    )
    punctuation = f"[^{WORD_CHARACTERS}{WHITESPACE_CHARACTERS}]"
    cleaned_text = F.regexp_replace(
        spaced_text,
        f"{_NON_LETTER_LOOKAHEAD}(?:({EMOTICON_PATTERN})|{punctuation})",
        "$1",
    )
    return _find_all(cleaned_text, f"[^{WHITESPACE_CHARACTERS}]+")


def split_syllables(entry: ColumnOrName) -> Column:
    """Lowercase a dictionary entry and split it on whitespace or underscores."""
    return _find_all(lowercase_text(entry), f"[^{WHITESPACE_CHARACTERS}_]+")


def build_bigrams(tokens: ColumnOrName) -> Column:
    """Return adjacent token pairs as structs of ``first_token`` and ``second_token``."""
    bigram_count = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.arrays_zip(
        F.slice(tokens, 1, bigram_count), F.slice(tokens, 2, bigram_count)
    )
    return bigrams.cast("array<struct<first_token:string,second_token:string>>")
