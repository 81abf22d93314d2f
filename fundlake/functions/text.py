"""Text cleaning as built-in column expressions.

Everything here stays inside the JVM (whole-stage codegen): accent folding is a
`translate` table derived once on the driver from `unicodedata`, not a UDF.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# What Python's str.strip() removes: Unicode white space plus the ASCII separators \x1c-\x1f.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_NOT_ASCII = r"[^\x{00}-\x{7f}]"

# Company-name noise removed by plain substring replacement, in this order:
# corporate suffixes and share-class marks after a space, then dots.
NAME_NOISE = (" S.A.", " S/A", " SA", " ON", " PN", " N1", " N2", " NM", ".")
# Abbreviations expanded word by word after cleaning.
NAME_ABBREVIATIONS = {"BCO": "BANCO", "CIA": "COMPANHIA"}


def pystrip(col: Column) -> Column:
    """Strip leading and trailing white space the way Python's str.strip() does."""
    return F.btrim(col, F.lit(WHITE_SPACE))


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, str]:
    """NFKD folding derived from unicodedata: (from, to) for `translate`, and a JSON map of all other
    characters, which expand to several ASCII characters or lie above U+FFFF."""
    src, dst, rare = [], [], {}
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ascii_form = unicodedata.normalize("NFKD", chr(cp)).encode("ascii", "ignore").decode("ascii")
        if len(ascii_form) == 1 and cp < 0x10000:
            src.append(chr(cp))
            dst.append(ascii_form)
        elif ascii_form:
            rare[chr(cp)] = ascii_form
    return "".join(src), "".join(dst), json.dumps(rare)


def ascii_fold(col: Column) -> Column:
    """NFKD-decompose and drop every non-ASCII character (no strip, no case change).

    ASCII texts stay as they are, and common characters are translated at once. Rare ones are looked up one by
    one, but only in texts that still hold any.
    """
    src, dst, expansions = _fold_tables()
    common = F.when(F.octet_length(col) == F.length(col), col).otherwise(F.translate(col, src, dst))
    table = F.from_json(F.lit(expansions), "map<string,string>")
    spelled = F.array_join(F.transform(F.regexp_extract_all(common, F.lit("(?s)."), F.lit(0)),
                                       lambda c: F.coalesce(F.element_at(table, c), c)), "")
    return F.when(common.rlike(_NOT_ASCII), F.regexp_replace(spelled, _NOT_ASCII, "")).otherwise(common)


def fold(col: Column) -> Column:
    """Accent- and case-folded text: NFKD, non-ASCII removed, stripped, lower case.

    Null folds to the empty string. Used for headers and account descriptions.
    """
    return F.coalesce(F.lower(pystrip(ascii_fold(col))), F.lit(""))


def clean_ticker(col: Column) -> Column:
    """Tickers compare stripped and upper-cased."""
    return F.upper(pystrip(col))


def standardize_company_name(col: Column, whole_words: bool = False) -> Column:
    """Registry-style company name used for name matching.

    Folded and upper-cased; the noise substrings are replaced by a space in
    order (plain substrings, so 'BCO SANTANDER' loses its ' SA' and becomes
    'BANCO NTANDER'); other punctuation becomes a space; white space collapses;
    BCO and CIA expand. `whole_words=True` only removes suffixes that end a word.
    Null gives ''.
    """
    s = F.upper(pystrip(ascii_fold(col)))
    for noise in NAME_NOISE:
        if whole_words and noise != ".":
            s = F.regexp_replace(s, F.lit(_regex_escape(noise) + r"(?=[^A-Z0-9]|$)"), F.lit(" "))
        else:
            s = F.replace(s, F.lit(noise), F.lit(" "))
    s = F.regexp_replace(s, r"[^A-Z0-9 ]", " ")
    s = F.trim(F.regexp_replace(s, r" +", " "))
    words = F.split(s, " ")
    mapping = F.create_map(*[F.lit(x) for kv in NAME_ABBREVIATIONS.items() for x in kv])
    words = F.transform(words, lambda w: F.coalesce(F.element_at(mapping, w), w))
    return F.coalesce(F.array_join(words, " "), F.lit(""))


def name_tokens(col: Column) -> Column:
    """Distinct words of a standardized name; the empty name has no words."""
    return F.array_distinct(F.array_remove(F.split(col, " "), ""))


def _regex_escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != " " else c for c in text)


def python_fold(text: str | None) -> str:
    """The same folding in plain Python, for code that already runs in a worker."""
    if text is None:
        return ""
    text = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
    return text.strip().lower()


# Reference SQL (DuckDB) of text_folding: every distinct account description and its folded form. The
# ordinal marks and the no-break space are decomposed by hand, as DuckDB's strip_accents leaves them.
TEXT_FOLDING_SQL = r"""
SELECT raw,
       coalesce(lower(regexp_replace(
         regexp_replace(strip_accents(replace(replace(replace(raw, 'º', 'o'), 'ª', 'a'), chr(160), ' ')),
                        '[^\x00-\x7F]', '', 'g'),
         '^[\s\x0b\x1c-\x1f]+|[\s\x0b\x1c-\x1f]+$', '', 'g')), '') AS folded
FROM (SELECT DISTINCT ds_conta AS raw FROM statement_lines)
"""
