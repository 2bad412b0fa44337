"""Toxicity by a weighted finite-state grammar over the clauses of a text.

An automaton finds insult stems and threat verbs.  Only the clauses around them are read further:
their words become a string of kinds (insult, threat, target, negation, report), and small weighted
transducers run over it side by side.  Each multiplies the weight of an insult or threat by what
stands before it, or, for its target, also behind it.  A learned insult makes a text toxic, aimed at someone or not, unless its clause
negates or reports it: "you are an idiot" counts, "you are not an idiot" and "he was never called an idiot" do not.
A text scores by its heaviest word in context, so a long text scores no higher for using mild words often.

The insult stems and the weights of insults and threat verbs are learned from labelled documents; the lists are fixed.
A null or empty text scores 0.  Rows are scored one by one: repeated rows get equal scores, and
columns other than the key and the text are ignored.  Without toxic labels the lexicon has no insults
and only threats score, below the limit.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import stored
from martwright.sources.tables import read_table

# Words that aim a clause at someone, turn it round, or report what another said.
KINDS = {
    "target": "you your u ur he she they them him her people du dich ihr sie tu toi vous elle ils tú usted ellos eres".split(),
    "negation": "not never no isn't aren't nicht kein keine nie pas jamais nunca jamás".split(),
    "report": "said says called calls wrote claimed quoted sagte nannte dit appelé dijo llamó".split(),
    "threat": "kill hurt destroy beat shoot stab töten verletzen tuer frapper matar golpear".split(),
}
KIND_OF = {word: kind for kind, words in KINDS.items() for word in words}
THREAT_WEIGHT = 0.8  # most for a threat verb that labelled texts do not show to be toxic; even aimed, it stays below the limit
CLAUSE = re.compile(r"[^.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

LIMIT = 0.7  # scores from here on count as toxic
TOXIC_ROWS, CLEAN_ROWS = 3_000, 6_000
STEMS = (4, 5, 6)  # letters


@dataclass(frozen=True)
class Transducer:
    """Arcs ``(state, kind) -> (next state, factor)``; any other kind leads to ``otherwise[state]`` with factor 1."""

    arcs: dict[tuple[int, str], tuple[int, float]]
    otherwise: dict[int, int]

    def step(self, state: int, kind: str) -> tuple[int, float]:
        return self.arcs.get((state, kind), (self.otherwise.get(state, state), 1.0))


# Learned weights lie between these two.  The least one is enough for LIMIT; turned round by the grammar, even the greatest is not.
LEAST, MOST = 3.0, 4.6
TELLING = 3.5  # log odds from which on a term counts as learned
TURNED, AIMED_AT = 1 / 3, 1.5

# A negation turns round what follows within three words.
NEGATED = Transducer(
    {(s, "negation"): (3, 1.0) for s in range(4)} | {(s, k): (s - 1, TURNED) for s in (1, 2, 3) for k in ("insult", "threat")},
    {3: 2, 2: 1, 1: 0})
# What is reported is turned round until the clause ends.
REPORTED = Transducer({(0, "report"): (1, 1.0), (1, "insult"): (1, TURNED), (1, "threat"): (1, TURNED)}, {})
# An insult or threat with a target in its clause counts for more.
AIMED = Transducer({(0, "target"): (1, 1.0), (1, "insult"): (1, AIMED_AT), (1, "threat"): (1, AIMED_AT)}, {})


def factors(kinds: list[str], machine: Transducer) -> list[float]:
    state, found = 0, []
    for kind in kinds:
        state, factor = machine.step(state, kind)
        found.append(factor)
    return found


def clause_weight(words: list[tuple[str, float]]) -> float:
    """Weight of a clause given as (kind, weight): its heaviest word, times the factors that the grammar gives it there."""
    kinds = [kind for kind, _ in words]
    aimed = map(max, factors(kinds, AIMED), reversed(factors(kinds[::-1], AIMED)))
    return max((weight * n * r * a for (_, weight), n, r, a in zip(words, factors(kinds, NEGATED), factors(kinds, REPORTED), aimed)), default=0.0)


@dataclass(frozen=True)
class Lexicon:
    """Weights of whole words, of stems that any ending may follow, and of threat verbs."""

    words: dict[str, float]
    stems: dict[str, float]
    threats: dict[str, float]


def fit_lexicon(labelled: DataFrame, text: str = "text", toxic: Column | str = "toxic",
                toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS) -> Lexicon:
    """Learn insult words and stems from at most ``toxic_rows`` toxic and ``clean_rows`` clean rows, taken by a hash of the row.

    Terms are chosen greedily by how many toxic rows they explain that no earlier term explains.
    Copies of one toxic text therefore do not turn its harmless words into insults.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).alias("toxic"), F.xxhash64(*labelled.columns).alias("draw")).dropna()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]{3,}"), F.lit(0)))
    taken = [rows.filter(F.col("toxic") == label).orderBy("draw").limit(n).select(words.alias("words"))
             for label, n in ((1, toxic_rows), (0, clean_rows))]

    def terms(document: set[str]) -> set[tuple[str, bool]]:
        return {(w, False) for w in document} | {(w[:n], True) for w in document for n in STEMS if len(w) > n}

    candidates, explains, n_bad = frequent_terms(taken[0]), defaultdict(set), 0
    for row in taken[0].toLocalIterator():
        for term in terms(set(row.words)) & candidates:
            explains[term].add(n_bad)
        n_bad += 1
    threats = {verb: (verb, False) for verb in KINDS["threat"]}
    counted = {*explains, *threats.values()}
    harmless, n_good = Counter(), 0
    for row in taken[1].toLocalIterator():
        harmless.update(t for t in terms(set(row.words)) if t in counted)
        n_good += 1

    def weight(term: tuple[str, bool]) -> float:
        return math.log((len(explains.get(term, ())) + 0.1) / (n_bad + 1) * (n_good + 1) / (harmless[term] + 0.1))

    def learned(term: tuple[str, bool]) -> float:
        return min(MOST, LEAST + (weight(term) - TELLING) / 5)

    telling = {t: rows for t, rows in explains.items() if weight(t) >= TELLING and not (t[1] and harmless[t])}
    lexicon = Lexicon({}, {}, {
        verb: learned(term) if term in telling else max(0.0, min(THREAT_WEIGHT, weight(term))) if harmless[term] else THREAT_WEIGHT
        for verb, term in threats.items()})
    left = set(range(n_bad))
    while telling:
        best = max(telling, key=lambda t: (len(telling[t]), -harmless[t], t))
        if len(telling[best]) < 2:
            break
        (lexicon.stems if best[1] else lexicon.words)[best[0]] = learned(best)
        left -= telling[best]
        telling = {t: now for t, rows in telling.items() if (now := rows & left)}
    return _with_rivals(lexicon, explains, weight, learned, n_bad)


def frequent_terms(documents: DataFrame) -> set[tuple[str, bool]]:
    """Words that three documents hold, and stems with five endings that two hold; ``documents`` has a list ``words``."""
    words = documents.select(F.monotonically_increasing_id().alias("document"), F.explode("words").alias("word"))
    stems = words.withColumn("letters", F.explode(F.array(*map(F.lit, STEMS)))).filter(F.length("word") > F.col("letters"))
    found = words.groupBy(F.col("word").alias("term"), F.lit(False).alias("stem")).agg(F.count("*").alias("n")).filter("n >= 3").drop("n").unionByName(
        stems.groupBy(F.expr("left(word, letters)").alias("term"), F.lit(True).alias("stem")).agg(
            F.count_distinct("document").alias("n"), F.count_distinct("word").alias("endings")).filter("n >= 2 and endings >= 5").drop("n", "endings"))
    return {(r.term, r.stem) for r in found.toLocalIterator()}


def _with_rivals(lexicon: Lexicon, explains: dict, weight, learned, n_toxic: int) -> Lexicon:
    """Add words as frequent and as telling as those chosen, which greedy choice leaves out when they appear together."""
    often = 0.03 * n_toxic
    for (term, is_stem), rows in explains.items():
        if len(rows) >= often and weight((term, is_stem)) >= 5 and not is_stem and not any(term.startswith(s) for s in lexicon.stems):
            lexicon.words.setdefault(term, learned((term, is_stem)))
    return lexicon


class Scorer:
    """Scores texts with the automaton of a lexicon and the grammar."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self.lexicon, self.automaton = lexicon, ahocorasick.Automaton()
        for term in {*lexicon.words, *lexicon.stems, *KINDS["threat"]}:
            self.automaton.add_word(term, len(term))
        self.automaton.make_automaton()

    def kind(self, word: str) -> tuple[str, float]:
        if word in self.lexicon.words:
            return "insult", self.lexicon.words[word]
        stem = next((word[:n] for n in STEMS if word[:n] in self.lexicon.stems), None)
        if stem:
            return "insult", self.lexicon.stems[stem]
        return KIND_OF.get(word, "other"), self.lexicon.threats.get(word, 0.0)

    def score(self, text: str) -> float:
        text = text.lower()
        found = [end + 1 - size for end, size in self.automaton.iter(text)]
        starts = [at for at in found if at == 0 or not text[at - 1].isalpha()]
        heaviest, read = 0.0, 0
        for at in starts:
            if at >= read:
                begin = max(text.rfind(mark, read, at) for mark in ".!?;\n") + 1 or read
                clause = CLAUSE.match(text, begin)
                heaviest = max(heaviest, clause_weight([self.kind(w) for w in WORD.findall(clause[0])]))
                read = clause.end()
        return 1 - math.exp(-heaviest / 2)


def score(df: DataFrame, key: str, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Key and ``score`` from 0 to 1 for each row of ``df``."""

    def batches(rows):
        scorer = Scorer(lexicon)
        for batch in rows:
            scores = [scorer.score(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["key", "score"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        batches, f"key {kind}, score double").withColumnRenamed("key", key)


def keep_civil(df: DataFrame, lexicon: Lexicon, text: str = "text", limit: float = LIMIT) -> DataFrame:
    """The rows of ``df`` whose text scores less than ``limit``, unchanged."""
    at = df.columns.index(text)

    def batches(rows):
        scorer = Scorer(lexicon)
        for batch in rows:
            yield batch.filter(pa.array([scorer.score(t or "") < limit for t in batch.column(at).to_pylist()], pa.bool_()))

    return df.mapInArrow(batches, df.schema)


def held_out(key: str) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The lexicon learned from the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id")).select("doc_id", "toxic")
    toxic, clean = (labels.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(n)
                    for label, n in ((1, TOXIC_ROWS), (0, CLEAN_ROWS)))
    # At most TOXIC_ROWS + CLEAN_ROWS pairs of numbers, so the texts need no shuffle.
    taken = stored(toxic.unionByName(clean), "labelled_rows")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_lexicon(stored(documents.join(F.broadcast(taken), "doc_id"), "labelled_texts"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the third that was kept out of learning marked."""
    documents = read_table(spark, data_dir, "documents")
    scores = score(documents, "doc_id", training_lexicon(spark, data_dir))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= LIMIT).cast("int").alias("predicted"))
