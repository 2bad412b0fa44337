"""Quality rules: a table of thresholds over text ratios, compiled into one Spark projection.

Every figure is a built-in column expression, so no row leaves the JVM.  A null text counts
as an empty one.  An empty text has no words, so the minimum length rejects it.  Rows are judged
one by one: repeated rows get equal verdicts, and other columns are neither read nor changed.

The stop words are those of English, German, French and Spanish.  Longer texts in other languages hold too few of them and are rejected;
give rules without ``stop_word_ratio`` to keep them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import bind
from martwright.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
BULLETS = ("-", "*", "•", "●")
WINDOW = 5

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as be by for from in is it of on that the this to was with "
    "auf das dem den der des die ein für ist mit nicht und von zu "
    "au avec dans de du en est et la le les pas pour que sur un une "
    "con del el las los no para por se su y").split()


@dataclass(frozen=True)
class Rule:
    """Reject a text whose ``figure`` lies outside ``least`` to ``most``, once it has ``from_words`` words."""

    figure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


# The stop-word ratio says nothing about a text of a few words, hence from_words.
RULES = (
    Rule("n_words", least=10),
    Rule("repeat_word_ratio", most=0.2),
    Rule("mean_word_chars", least=2.5, most=12.0),
    Rule("symbol_word_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02, from_words=100),
    Rule("dup_line_ratio", most=0.5),
    Rule("ellipsis_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9),
)


def _without(text: Column, chars: str) -> Column:
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _window_hashes(word_hashes: Column) -> Column:
    """One hash for each run of five words; the array is empty for shorter texts."""
    starts = F.slice(word_hashes, F.lit(1), F.greatest(F.size(word_hashes) - (WINDOW - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: F.xxhash64(
        first, *[F.get(word_hashes, i + k) for k in range(1, WINDOW)]))


def _covered_words(starts: Column) -> Column:
    """How many words the windows at these ascending starts cover together."""
    steps = F.transform(starts, lambda start, k: F.coalesce(
        F.least(F.get(starts, k + 1) - start, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeated_words(windows: Column) -> Column:
    """Words inside a window of five words that occurs twice or more in the text.

    Sorting the windows by hash brings equal ones together, so the work stays n log n for
    texts of any length; most texts repeat none and skip the sort.
    """

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, k: F.coalesce(F.get(ordered, k + 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(ordered, k - 1)["h"] == x["h"], F.lit(False)))
        return bind(F.sort_array(F.transform(twice, lambda x: x["i"])), _covered_words)

    numbered = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        bind(F.sort_array(numbered), repeated))


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def text_figures(texts: DataFrame) -> DataFrame:
    """Counts and ratios for a frame of columns ``row`` and ``text``, beside ``row``.

    A ratio is 0 where the text has no words or lines.  Each step reads the arrays of the step
    before it as stored columns, which is faster than nesting the expressions.
    """
    texts = texts.select("row", F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.select("row", "text", F.split("text", "[ \t-\r]").alias("pieces"), F.split("text", "\n").alias("lines"))
    words = pieces.select(
        "row", F.filter("pieces", lambda w: w != "").alias("words"),
        F.filter("lines", lambda line: line.rlike("[^ \t-\r]")).alias("lines"),
        (F.length("text") - F.size("pieces") + 1).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"))
    hashes = words.select(
        "row", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("lines", lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))).alias("n_ellipsis"),
        F.size(F.filter("lines", lambda x: F.substring(F.ltrim(x), 1, 1).isin(*BULLETS))).alias("n_bullets"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashes.withColumn("hashes", _window_hashes(F.col("hashes")))
    return windows.withColumn("n_repeat_words", _repeated_words(F.col("hashes")).cast("long")).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _ratio("n_repeat_words", "n_words").alias("repeat_word_ratio"), _ratio("word_chars", "n_words").alias("mean_word_chars"),
        _ratio("n_symbols", "n_words").alias("symbol_word_ratio"), _ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        _ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"), _ratio("n_ellipsis", "n_lines").alias("ellipsis_line_ratio"),
        _ratio("n_bullets", "n_lines").alias("bullet_line_ratio"))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where the figures keep every rule of the table: one expression over their columns."""
    kept = F.lit(True)
    for rule in rules:
        value, short = F.col(rule.figure), F.col("n_words") < rule.from_words
        if rule.least is not None:
            kept = kept & ((value >= rule.least) | short)
        if rule.most is not None:
            kept = kept & ((value <= rule.most) | short)
    return kept


def judge(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, carry: tuple[str, ...] = ("*",)) -> DataFrame:
    """For each row of ``df``: its columns ``carry`` as struct ``row``, every figure of its text, and the verdict ``kept``."""
    rows = df.select(F.struct(*carry).alias("row"), df[text].alias("text"))
    return text_figures(rows).withColumn("kept", passes(rules))


def keep_good(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``df`` whose text keeps every rule, unchanged.

    A verdict of no or one entry is exploded instead of filtered on, because a filter would be
    moved below the figures and work them out anew for each rule.
    """
    return judge(df, text, rules).select(
        F.explode(F.when(F.col("kept"), F.array("row")).otherwise(F.array().cast(f"array<{df.schema.simpleString()}>")))
        .alias("row")).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, to see which rules reject what."""
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge(read_table(spark, data_dir, "documents"), carry=("doc_id",)).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"))
