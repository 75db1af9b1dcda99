"""Quality rules that judge lines first and documents by what is left of them.

A line goes if it is mostly symbols or repeated punctuation, looks like
navigation, or is boilerplate.  A document is rejected if it loses more than
half of its words that way, if it is very short, or if it mostly repeats itself.
Everything is a column expression over one row, so no text leaves its partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import table, whole_text

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
# Symbols and runs of punctuation, in percent of a line's characters.
MAX_SYMBOL_PERCENT = 4
NAVIGATION_CHARS = 40
_SPACE = r"[\x20\x09-\x0D]"
_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_NAVIGATION = (r"(?i)\b(home|menu|login|log in|sign in|sign up|register|search|next|previous|back to top|contact|about us|"
               r"startseite|anmelden|suche|weiter|accueil|connexion|recherche|suivant|inicio|buscar|siguiente)\b")
_BOILERPLATE = ("all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "we use cookies",
                "enable javascript", "lorem ipsum", "powered by", "click here", "alle rechte vorbehalten",
                "tous droits réservés", "todos los derechos reservados")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE + "+"), lambda w: w != "")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _bad_line(line: Column) -> Column:
    symbols = F.char_length(line) - F.char_length(_without(line, _SYMBOLS)) + F.regexp_count(line, F.lit(r"[!?.,;:]{2,}"))
    return ((100 * symbols > MAX_SYMBOL_PERCENT * F.char_length(line))
            | ((F.char_length(line) <= NAVIGATION_CHARS) & ~line.rlike(r"[.!?…:;][\"'»”)]*\s*$") & line.rlike(_NAVIGATION))
            | _bound(F.lower(line), lambda lower: reduce(Column.__or__, [lower.contains(phrase) for phrase in _BOILERPLATE])))


def _repeated_words(words: Column, size: int = 3) -> Column:
    """Words that lie in a window of ``size`` words that the text holds twice or more."""
    n = F.size(words)
    starts = F.when(n >= size, F.sequence(F.lit(0), n - size)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*(words[i + k] for k in range(size))))

    def covered(ordered: Column) -> Column:
        """Neighbours in hash order are equal windows; overlapping windows count each word once."""
        last = F.size(ordered) - 1
        equal = F.filter(ordered, lambda w, i: ((i > 0) & (ordered[F.greatest(i - 1, F.lit(0))]["hash"] == w["hash"]))
                         | ((i < last) & (ordered[F.least(i + 1, last)]["hash"] == w["hash"])))
        start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.array_sort(F.transform(equal, lambda w: w["at"])), start,
                           lambda sum_, at: F.struct(at.alias("last"), (sum_["n"] + F.least(F.lit(size), at - sum_["last"])).alias("n")),
                           lambda sum_: sum_["n"])

    def repeated(hashes: Column) -> Column:
        """Most texts repeat no window and need no sorting."""
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bound(ordered, covered))

    return _bound(windows, repeated)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def judge_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Metrics, verdict and cleaned text of every row.

    Returns ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of the whole text; ``base_failed`` (too short or repetitive);
    ``kept``; and ``clean_text``, the lines that passed.  Other columns are ignored.
    NULL and blank texts have no words and fail.
    """
    text = whole_text(text_column)
    measured = (docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
                .withColumn("words", _words(F.col("text")))
                .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: _without(x, _SPACES) != ""))
                .select("doc_id", "lines", F.size("words").cast("long").alias("n_words"),
                        F.char_length(_without(F.col("text"), _SPACES)).cast("long").alias("word_chars"),
                        (F.char_length("text") - F.char_length(_without(F.col("text"), _SYMBOLS))).cast("long").alias("n_symbols"),
                        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
                        F.filter("lines", lambda x: ~_bad_line(x)).alias("good_lines")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    clean = F.array_join("good_lines", "\n")
    lost = F.col("word_chars") - F.char_length(_without(clean, _SPACES))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"),
                           (~failed & (100 * lost <= MAX_LOST_PERCENT * F.col("word_chars"))).alias("kept"),
                           clean.alias("clean_text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics and verdict of every document."""
    return judge_lines(table(spark, folder, "documents")).drop("clean_text")
