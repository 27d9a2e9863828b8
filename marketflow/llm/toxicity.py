"""Toxicity from a learned lexicon, misspellings included.

The lexicon holds the words that labelled toxic documents use far more often
than clean ones do, quotations aside.  It is stored as a trie, which a Levenshtein automaton of each text word
walks, so that a word one edit away from a term is caught too.  Every match is
weighed by how often labelled documents with such a match are toxic: matches
are told apart by term, by exact or misspelled form, and by their context
window, where quotation marks and words of reporting speak for a quotation
rather than abuse.  Learning takes word and match counts from all labelled
documents that it may use.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import saved, saved_compressed, with_hint

#: Terms at most, the ones in most toxic documents.
LEXICON = 20_000
#: A term must lean to toxic documents so clearly that chance alone would give this many terms at most.
CHANCE_TERMS = 0.05
#: How many times as often toxic documents must use a term as clean ones, quotations aside.
MIN_RATIO = 5
#: Shorter terms must be spelled right.
MIN_FUZZY = 5
#: Words on either side that a match's context takes in.
CONTEXT = 3
#: Prior weight of a kind of match, in documents.
PRIOR = 8.0
#: Words a task remembers the matches of, or counts before it passes them on.
REMEMBERED = 500_000
#: Longer parts of a text are looked at anew each time.
LONGEST_REMEMBERED = 50

WORD = re.compile(r"[^\W_]+")
QUOTES = "\"“”„«»‹›"
QUOTE = re.compile(f"[{QUOTES}]")
REPORTING = frozenset(
    "said says saying called calls calling word words term terms phrase quote quoted quotes wrote writes means meaning slur insult".split()
)


def is_quoted(text: str, words: list[tuple[str, int, int]], i: int) -> bool:
    """Whether the context window of word ``i`` speaks for a quotation; ``words`` has each one's start and end."""
    near = words[max(0, i - CONTEXT) : i + CONTEXT + 1]
    before, after = text[max(0, near[0][1] - 1) : words[i][1]], text[words[i][2] : near[-1][2] + 1]
    if any(q in before for q in QUOTES) and any(q in after for q in QUOTES):
        return True
    return any(w in REPORTING for w, _, _ in near)


def distinct_words(text: str) -> set[str]:
    """The different words of a text."""
    parts = set(text.split())
    plain = {p for p in parts if p.isalnum()}  # such a part is one word
    return plain.union(WORD.findall(" ".join(parts - plain)))


def may_quote(text: str, words: set[str]) -> bool:
    """Whether a text with these words has any sign of a quotation."""
    return not REPORTING.isdisjoint(words) or any(q in text for q in QUOTES)


def own_words(text: str | None) -> set[str]:
    """The words that a text uses outside quotations."""
    text = (text or "").lower()
    found = distinct_words(text)
    if not may_quote(text, found):
        return found
    words = [(m.group(), m.start(), m.end()) for m in WORD.finditer(text)]
    starts = [start for _, start, _ in words]
    marks = [i for i, (w, _, _) in enumerate(words) if w in REPORTING] + [bisect(starts, m.start()) for m in QUOTE.finditer(text)]
    close = {i for at in marks for i in range(max(0, at - CONTEXT - 1), min(len(words), at + CONTEXT + 2))}
    quoted = {i for i in close if is_quoted(text, words, i)}
    return {w for i, (w, _, _) in enumerate(words) if i not in quoted}


def trie_of(terms: Iterable[str], backwards: bool) -> dict:
    """Nested dictionaries by letter, read from the front or the back; the key "" holds the term that ends there."""
    trie: dict = {}
    for term in terms:
        node = trie
        for letter in reversed(term) if backwards else term:
            node = node.setdefault(letter, {})
        node[""] = term
    return trie


def follow(node: dict | None, letters: str) -> dict | None:
    """The node that the letters lead to."""
    for letter in letters:
        if node is None:
            break
        node = node.get(letter)
    return node


def walk(trie: dict, word: str) -> Iterator[str]:
    """Terms of a trie within one edit of a word: trie and automaton advance together.

    As long as the automaton has made no edit, it is in one state, from which
    every edit is tried; after an edit the rest must follow letter by letter.
    """
    node: dict | None = trie
    for read in range(len(word) + 1):
        rest, after = word[read:], word[read + 1 :]
        ends = [follow(node, after)]  # a letter too many, or none left
        for letter, below in node.items():
            if letter:
                ends.append(follow(below, rest))  # a letter of the term left out
                if rest:
                    ends.append(follow(below, after))  # another letter in its place
        yield from (end[""] for end in ends if end and "" in end)
        node = follow(node, rest[:1])
        if node is None:
            return


class Lexicon:
    """Terms in tries, which find those within one edit of a word."""

    def __init__(self, terms: Iterable[str]):
        self.terms = frozenset(terms)
        fuzzy = [t for t in self.terms if len(t) >= MIN_FUZZY]
        self.tries = trie_of(fuzzy, backwards=False), trie_of(fuzzy, backwards=True)
        self.known: dict[str, str | None] = {}
        #: Parts of texts, cut at white space, that hold no term.
        self.clear: set[str] = set()

    def find(self, word: str) -> str | None:
        """The term that the word is, or is one edit away from; the first in order of several."""
        if word in self.terms:
            return word
        if len(word) < MIN_FUZZY - 1:
            return None
        if word not in self.known:
            if len(self.known) > REMEMBERED:
                self.known = {}
            self.known[word] = min(self.within_one_edit(word), default=None)
        return self.known[word]

    def within_one_edit(self, word: str) -> set[str]:
        """One edit leaves one half of a term as it is, so the walk starts below the letters of that half."""
        same = (len(word) - 1) // 2
        found: set[str] = set()
        for trie, letters in zip(self.tries, (word, word[::-1])):
            node = follow(trie, letters[:same])
            if node is not None:
                found.update(walk(node, letters[same:]))
        return found

    def matches(self, text: str | None) -> set[tuple[str, bool, bool]]:
        """``(term, misspelled, quoted)`` of every match in a text."""
        text = (text or "").lower()
        if len(self.clear) > REMEMBERED:
            self.clear = set()
        found: dict[str, str] = {}
        for part in set(text.split()) - self.clear:
            terms = {word: term for word in WORD.findall(part) if (term := self.find(word))}
            found |= terms
            if not terms and len(part) <= LONGEST_REMEMBERED:
                self.clear.add(part)
        if not found:
            return set()
        if not may_quote(text, distinct_words(text)):
            return {(term, word != term, False) for word, term in found.items()}
        words = [(m.group(), m.start(), m.end()) for m in WORD.finditer(text)]
        return {(found[w], w != found[w], is_quoted(text, words, i)) for i, (w, _, _) in enumerate(words) if w in found}


class Judge:
    """The lexicon with the chance of toxicity that each kind of match speaks for."""

    def __init__(self, lexicon: Lexicon, counts: dict[tuple[str, bool, bool], tuple[int, int]], toxic: int, clean: int):
        self.lexicon = lexicon
        self.base = (toxic + 1) / (toxic + clean + 20)
        kinds = defaultdict(lambda: [0, 0])
        for (_, *kind), (bad, good) in counts.items():
            kinds[tuple(kind)][0] += bad
            kinds[tuple(kind)][1] += good
        # Unless documents say otherwise, quotations are mostly harmless.
        start = {kind: 0.3 if kind[1] else 0.7 for kind in ((m, q) for m in (False, True) for q in (False, True))}
        self.kinds = {k: (kinds[k][0] + PRIOR * p) / (sum(kinds[k]) + PRIOR) for k, p in start.items()}
        self.chance = {
            (term, *kind): (bad + PRIOR * self.kinds[tuple(kind)]) / (bad + good + PRIOR)
            for (term, *kind), (bad, good) in counts.items()
        }

    def score(self, text: str | None) -> float:
        """The chance that the text is toxic, from 0 to 1; several matches add up."""
        found = self.lexicon.matches(text)
        if not found:
            return min(self.base, 0.4)
        odds = [math.log(p / (1 - p)) for p in (min(0.99, max(0.01, self.chance.get(m, self.kinds[m[1:]]))) for m in found)]
        # A weak match doesn't speak against a strong one.
        total = max(odds) + 0.5 * sum(sorted((o for o in odds if o > 0), reverse=True)[1:])
        return 1 / (1 + math.exp(-min(total, 30)))


def labelled(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """``text, toxic`` of the documents in ``marked`` (``doc_id, toxic``, each id once), with few texts moved.

    Maps of hashed ids tell toxic, clean and mistaken documents apart, the last
    being those without a label that a map of labels holds by chance.  A
    document that is in one map of labels only, and not a mistaken one, needs no
    join; the few others are joined.
    """
    ids = docs.select("doc_id")
    toxic, clean = marked.filter("toxic = 1").select("doc_id"), marked.filter("toxic = 0").select("doc_id")

    def likely(rows: DataFrame) -> DataFrame:
        return with_hint(with_hint(rows, "bad", ["doc_id"], toxic), "good", ["doc_id"], clean).filter("bad or good")

    mistaken = likely(ids).select("doc_id").join(marked, "doc_id", "left_anti")
    found = with_hint(likely(docs.select("doc_id", "text")), "mistaken", ["doc_id"], mistaken)
    sure = (F.col("bad") != F.col("good")) & ~F.col("mistaken")
    joined = found.filter(~sure).select("doc_id", "text").join(marked, "doc_id").select("text", "toxic")
    return found.filter(sure).select("text", F.col("bad").cast("int").alias("toxic")).unionByName(joined)


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame, use: Column) -> Judge:
    """A judge from the labelled documents that ``use`` picks; ``labels`` has ``doc_id, toxic``."""
    marked = labels.filter(use & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic"))
    content = F.md5(F.lower(F.regexp_replace("text", r"[^\p{L}\p{N}]+", " ")).cast("binary"))
    known = saved_compressed(spark, labelled(docs, marked).withColumn("content", content), "labelled")

    def counted(bad: Counter, good: Counter, schema: pa.Schema) -> pa.RecordBatch:
        rows = [(*(k if isinstance(k, tuple) else (k,)), bad[k], good[k]) for k in bad.keys() | good.keys()]
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def tally(found, names: list) -> callable:
        """Counts toxic and clean documents for each thing that ``found`` gives of a text."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([*names, ("bad", pa.int64()), ("good", pa.int64())])
            bad, good = Counter(), Counter()
            for batch in batches:
                for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                    (bad if toxic else good).update(found(text.as_py()))
                    if len(bad) + len(good) > REMEMBERED:
                        yield counted(bad, good, schema)
                        bad, good = Counter(), Counter()
            yield counted(bad, good, schema)

        return run

    sums = (F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    sizes = Counter({bool(r["toxic"]): r["count"] for r in known.groupBy("toxic").count().collect()})
    # Copies must not vouch for a term: of documents with the same words in the same order one counts.
    # Texts that have none stay where they are.
    same = ["content", "toxic"]
    copied = with_hint(known, "copied", same, known.groupBy(*same).count().filter("count > 1"))
    apart = copied.filter("not copied").unionByName(copied.filter("copied").dropDuplicates(same))
    words = apart.select("text", "toxic").mapInArrow(
        tally(own_words, [("word", pa.string())]), "word string, bad long, good long"
    )
    words = saved(spark, words.groupBy("word").agg(*sums).filter("bad > 0"))
    share = (sizes[True] + 1) / (sizes[True] + sizes[False] + 2)
    least = math.log(max(1, words.count()) / CHANCE_TERMS)
    uses = F.col("bad") + F.col("good")
    lean = F.col("bad") * F.log(F.col("bad") / uses / share)
    lean += F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / uses / (1 - share))).otherwise(0.0)
    often = F.col("bad") * (sizes[False] + 1) >= MIN_RATIO * (sizes[True] + 1) * F.col("good")
    terms = words.filter((lean >= least) & often & (F.length("word") > 2)).orderBy(F.desc("bad"), "word").limit(LEXICON).collect()
    lexicon = Lexicon(r["word"] for r in terms)
    kind = ["term", "misspelled", "quoted"]
    matches = known.mapInArrow(
        tally(lexicon.matches, [("term", pa.string()), ("misspelled", pa.bool_()), ("quoted", pa.bool_())]),
        "term string, misspelled boolean, quoted boolean, bad long, good long",
    ).groupBy(*kind).agg(*sums)
    counts = {(r["term"], r["misspelled"], r["quoted"]): (r["bad"], r["good"]) for r in matches.collect()}  # four per term at most
    return Judge(lexicon, counts, sizes[True], sizes[False])


def judge_documents(docs: DataFrame, judge: Judge) -> DataFrame:
    """``doc_id, score, predicted`` for every document; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(judge)  # LEXICON terms at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = shared.value
        for batch in batches:
            scores = [judge.score(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())],
                ["doc_id", "score", "predicted"],
            )

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return given.mapInArrow(run, "doc_id long, score double, predicted int")
