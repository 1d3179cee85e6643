"""Line-first cleaning: judge every line, drop the lines that fail, reject documents that lose too much.

All expressions are Spark SQL functions over arrays inside one row, so a document is
cleaned where it is read: no shuffle and no Python.

Defined results for unusual rows: a null or empty text has no words and is rejected;
repeated rows are judged one by one; other columns never take part.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Licence, copyright and site notices, matched without regard to case: phrases in English, German, French
# and Spanish, then marks that stand in notices of any language.
BOILERPLATE = (
    r"(?iu)all rights reserved|licensed under|released under the|terms of (use|service)|privacy policy"
    r"|cookie policy|we use cookies|enable javascript|lorem ipsum|copyright (\(c\)|©|\d{4})"
    r"|alle rechte vorbehalten|lizenziert unter|datenschutzerklärung|wir verwenden cookies"
    r"|tous droits réservés|sous licence|politique de confidentialité|nous utilisons des cookies"
    r"|todos los derechos reservados|bajo (la )?licencia|política de privacidad|utilizamos cookies"
    r"|©\s*\d{4}|\bCC[ -]BY(-NC)?(-SA|-ND)?\b"
)
# Separators between the entries of a menu, a breadcrumb trail or a table row.
NAVIGATION = r"[|»›•·>]|::"
# A line like an entry of a menu: up to three words, the first with a capital, and no mark at the end.
ENTRY = r"^[\x20\x09-\x0D]*\p{Lu}[^\x20\x09-\x0D]*+([\x20\x09-\x0D]+[^\x20\x09-\x0D]++){0,2}(?<![.!?,;:…])[\x20\x09-\x0D]*$"
# Marks in a row that no sentence needs, such as "!!" or ",!!"; three dots are allowed.
STACKED_MARKS = r"(?!\.\.\.(?![.!?,;:]))[.!?,;:]{2,}"


@dataclass(frozen=True)
class Rules:
    """Limits of the cleaning.

    max_symbol_share: characters of ``#*$%&|<>`` a line may have, as a share of its length.
    max_marks_per_word: stacked punctuation marks a line may have per word.
    max_separators_per_word: menu separators a line may have per word, if it has three or more.
    max_entries: lines like menu entries that may follow each other, blank lines aside; longer
    runs are removed as menus. Single headings and short verse stay.
    min_words, max_repeat_share: documents with fewer words, or with a larger share of
    words inside repeated 3-word windows, are rejected whatever their lines are like.
    max_lost_share: share of its characters a document may lose with the removed lines.
    """

    max_symbol_share: float = 0.1
    max_marks_per_word: float = 0.2
    max_separators_per_word: float = 0.3
    max_entries: int = 4
    min_words: int = 50
    max_repeat_share: float = 0.5
    max_lost_share: float = 0.5


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once per row however often body names it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a 3-word window found at least twice among the words."""

    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def neighbours(found: Column) -> Column:
            runs = F.zip_with(
                found,
                F.slice(found, 2, F.size(found)),
                lambda a, b: F.when(
                    a["h"] == b["h"],
                    F.array(a["i"], a["i"] + 1, a["i"] + 2, b["i"], b["i"] + 1, b["i"] + 2),
                ),
            )
            return F.size(F.array_distinct(F.flatten(F.filter(runs, lambda r: r.isNotNull()))))

        return _with(ordered, neighbours)

    grams = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1,
        F.greatest(F.size(words) - 2, F.lit(0)),
    )
    return _with(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))


def _line_passes(line: Column, rules: Rules) -> Column:
    """True for blank lines and for lines that no rule objects to."""
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    separators = F.regexp_count(line, F.lit(NAVIGATION))
    marks = F.regexp_count(line, F.lit(STACKED_MARKS))
    n_words = F.size(F.split(F.trim(line), SPACE))
    punctuation = (symbols > F.length(line) * rules.max_symbol_share) | (marks > n_words * rules.max_marks_per_word)
    navigation = (separators >= 3) & (separators > n_words * rules.max_separators_per_word)
    return ~(punctuation | navigation | line.rlike(BOILERPLATE))


def _in_menus(lines: Column, rules: Rules) -> Column:
    """For every line, whether it lies in a run of more menu entries than allowed."""
    # One letter a line: e(ntry), b(lank) or t(ext). A run of entries is then a piece of this string.
    kinds = F.transform(lines, lambda line: F.when(line.rlike(ENTRY), "e").when(line.rlike(NOT_SPACE), "t").otherwise("b"))
    runs = F.regexp_extract_all(F.array_join(kinds, ""), F.lit("e([eb]*e)?|[^e]++"), F.lit(0))
    is_menu = lambda run: F.length(F.replace(run, F.lit("b"), F.lit(""))) > rules.max_entries
    return F.flatten(F.transform(runs, lambda run: F.array_repeat(run.startswith("e") & is_menu(run), F.length(run))))


def assess(docs: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """Every row as the struct ``row``, with its figures, verdict and cleaned text.

    Columns: row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines, n_removed_lines, lost_share, base_failed, kept, clean_text.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    of_words = _with(
        F.filter(F.split(whole, SPACE), lambda w: w != ""),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    of_lines = _with(
        F.split(whole, "\n"),
        lambda lines: F.struct(
            _with(
                F.filter(lines, lambda line: line.rlike(NOT_SPACE)),
                lambda full: (F.size(full) - F.size(F.array_distinct(full))).cast("long"),
            ).alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            _with(
                _in_menus(lines, rules),
                lambda menu: F.filter(lines, lambda line, i: ~F.get(menu, i) & _line_passes(line, rules)),
            ).alias("passed"),
        ),
    )
    # Spark does not push filters below a generator, so a filter on the verdict reuses these figures.
    figures = F.struct(
        F.length(whole).alias("n_chars"),
        F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        of_words.alias("w"),
        of_lines.alias("l"),
    )
    found = docs.select(F.struct("*").alias("row"), F.inline(F.array(figures)))
    clean = F.array_join("l.passed", "\n")
    base_failed = (F.col("w.n_words") < rules.min_words) | (
        F.col("w.n_repeat_words") > F.col("w.n_words") * rules.max_repeat_share
    )
    lost = F.when(F.col("n_chars") == 0, 0.0).otherwise(1 - F.length("clean_text") / F.col("n_chars"))
    return (
        found.withColumn("clean_text", clean)
        .withColumn("lost_share", lost)
        .select(
            "row",
            "w.n_words",
            "w.word_chars",
            "n_symbols",
            "l.n_dup_lines",
            "w.n_repeat_words",
            "l.n_lines",
            (F.col("l.n_lines") - F.size("l.passed")).alias("n_removed_lines"),
            "lost_share",
            base_failed.alias("base_failed"),
            (~base_failed & (F.col("lost_share") <= rules.max_lost_share)).alias("kept"),
            "clean_text",
        )
    )


def clean(docs: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with the columns they came with and the text without its failed lines."""
    judged = assess(docs, text, rules).where("kept")
    return judged.select(
        *[F.col("clean_text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    )


def document_quality(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition figures of every document and whether the cleaning keeps it."""
    return assess(docs).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "lost_share",
    )
