"""Product-name search jobs against a plain-Python implementation of the rules."""

import json
import math
from collections import Counter, defaultdict

import pytest
import regex

from marketflow.functions.text import WORD_PATTERN
from marketflow.operators import name_index
from marketflow.plans import search as jobs
from tests import oracle

WORD = regex.compile(WORD_PATTERN)


def words(text):
    return [] if text is None else WORD.findall(text.lower())


def one_object(value):
    if value is None:
        return None

    def reject(_):
        raise ValueError("not JSON")

    try:
        v = json.loads(value, parse_constant=reject)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request):
    folder = oracle.data_dir(request.param)
    rows = oracle.run_sql(
        "SELECT DISTINCT \"partition\", \"offset\", value FROM topic_records WHERE topic = 'products'", folder
    )
    docs = {}
    for part, off, value in rows:
        obj = one_object(value)
        if obj is not None and isinstance(obj.get("name"), str):
            docs[f"products+{part}+{off}"] = (words(obj["name"]), value, obj.get("price"))
    cmds = oracle.run_sql(
        "SELECT DISTINCT command_id, argv FROM client_commands WHERE len(argv) >= 1 AND argv[1] = 'search'", folder
    )
    texts = {cid: (argv[1] if len(argv) > 1 else None) for cid, argv in cmds}
    return folder, docs, texts


def test_bm25_top10(spark, corpus):
    folder, docs, texts = corpus
    with_words = {d: w for d, (w, _, _) in docs.items() if w}
    n = len(with_words)
    avg = sum(len(w) for w in with_words.values()) / n
    df = Counter(t for w in with_words.values() for t in set(w))
    want = set()
    for cid, text in texts.items():
        q = set(words(text))
        scores = []
        for d, w in with_words.items():
            c = Counter(w)
            sc = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * len(w) / avg))
                     for t in q if t in c)
            if any(t in c for t in q):
                scores.append((-round(sc, 6), d, sc))
        for rank, (_, d, sc) in enumerate(sorted(scores)[:10], 1):
            want.add((cid, rank, d, round(sc, 6)))
    got = {(r.command_id, r.rank, r.doc_id, round(r.score, 6)) for r in jobs.name_search_commands(spark, folder).collect()}
    assert got == want


def test_word_matches_and_zero_results(spark, corpus):
    folder, docs, texts = corpus
    index = defaultdict(set)
    for d, (w, _, _) in docs.items():
        for t in w:
            index[t].add(d)
    want = {(cid, d) for cid, text in texts.items() for t in set(words(text)) for d in index.get(t, ())}
    got = {(r.command_id, r.doc_id) for r in jobs.name_word_matches(spark, folder).collect()}
    assert got == want
    failing = Counter(text for cid, text in texts.items()
                      if text is not None and not any(t in index for t in words(text)))
    got_zero = {r.text: r.commands for r in jobs.zero_result_searches(spark, folder).collect()}
    assert got_zero == dict(failing)
    counts = Counter(t for text in texts.values() for t in set(words(text)))
    got_counts = {r.word: (r.commands, r.documents) for r in jobs.search_word_counts(spark, folder).collect()}
    assert got_counts == {t: (c, len(index.get(t, ()))) for t, c in counts.items()}


def test_postings(spark, corpus):
    folder, docs, _ = corpus
    want = set()
    for d, (w, _, _) in docs.items():
        for t in set(w):
            want.add((t, d, w.count(t), tuple(i for i, x in enumerate(w) if x == t), len(w)))
    got = {(r.term, r.doc_id, r.tf, tuple(r.positions), r.doc_len) for r in jobs.name_postings(spark, folder).collect()}
    assert got == want


def test_saved_index_gives_the_answers_of_each_morning(spark, corpus, tmp_path):
    folder, docs, _ = corpus
    days = dict(oracle.run_sql(
        "SELECT DISTINCT 'products+' || \"partition\" || '+' || \"offset\", CAST(\"timestamp\" AS DATE) FROM topic_records "
        "WHERE topic = 'products'", folder))
    commands = oracle.run_sql(
        "SELECT DISTINCT command_id, argv[2], CAST(issued_at AS DATE) FROM client_commands WHERE argv[1] = 'search' AND len(argv) > 1", folder)
    want, answers = set(), {}
    for cid, text, day in commands:
        q = frozenset(words(text))
        if (q, day) not in answers:
            seen = {d: w for d, (w, _, _) in docs.items() if w and days[d] < day}
            total, scores = sum(map(len, seen.values())), []
            df = {t: sum(t in w for w in seen.values()) for t in q}
            for d, w in seen.items():
                if q & set(w):
                    score = sum(math.log(1 + (len(seen) - df[t] + 0.5) / (df[t] + 0.5)) * w.count(t) * 2.2
                                / (w.count(t) + 1.2 * (0.25 + 0.75 * len(w) * len(seen) / total)) for t in q if t in w)
                    scores.append((-round(score, 6), d))
            answers[q, day] = sorted(scores)[:10]
        want |= {(cid, rank, d, -score) for rank, (score, d) in enumerate(answers[q, day], 1)}
    result = lambda df: {(r.command_id, r.rank, r.doc_id, round(r.score, 6)) for r in df.collect()}
    assert result(jobs.saved_index_search(spark, folder)) == want and want
    # In three steps, with a day indexed twice.
    cuts, index = sorted(set(days.values())), str(tmp_path / "index")
    a, b = cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3]
    for since, until in ((None, b), (a, b), (b, None)):
        jobs.index_products(spark, folder, index, since, until)
    assert result(jobs.search_saved_index(spark, folder, index)) == want
    ids = lambda df: {r.doc_id for r in df.collect()}
    assert ids(name_index.wildcard_documents(spark, index, "lam*")) == ids(jobs.wildcard_search(spark, folder))
    assert ids(name_index.phrase_documents(spark, index, ["red", "lamp"])) == ids(jobs.phrase_search(spark, folder))
    near = {(r.doc_id, r.distance) for r in name_index.fuzzy_documents(spark, index, "kettel").collect()}
    assert near == {(r.doc_id, r.distance) for r in jobs.fuzzy_search(spark, folder).collect()}


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_search_variants(spark, corpus):
    folder, docs, _ = corpus
    got = {r.doc_id for r in jobs.wildcard_search(spark, folder, "lam*").collect()}
    assert got == {d for d, (w, _, _) in docs.items() if any(regex.fullmatch("lam.*", t) for t in w)}
    got = {r.doc_id for r in jobs.wildcard_search(spark, folder, "?a*p").collect()}
    assert got == {d for d, (w, _, _) in docs.items() if any(regex.fullmatch(".a.*p", t) for t in w)}

    def priced(p):
        return isinstance(p, (int, float)) and not isinstance(p, bool) and 10 <= p <= 100

    got = {r.doc_id for r in jobs.boolean_search(spark, folder, ("red",), (), ("mini",), 0, 1000).collect()}
    assert got == {d for d, (w, _, p) in docs.items()
                   if "red" in w and "mini" not in w and isinstance(p, (int, float)) and not isinstance(p, bool)
                   and 0 <= p <= 1000}
    got = {r.doc_id for r in jobs.boolean_search(spark, folder).collect()}
    assert got == {d for d, (w, _, p) in docs.items()
                   if "red" in w and ({"lamp", "kettle"} & set(w)) and "mini" not in w and priced(p)}
    for phrase in ("red lamp", "smart rug", "3.5mm"):
        pw = words(phrase)
        got = {r.doc_id for r in jobs.phrase_search(spark, folder, phrase).collect()}
        assert got == {d for d, (w, _, _) in docs.items() if any(w[i:i + len(pw)] == pw for i in range(len(w)))}
    got = {r.doc_id: r.distance for r in jobs.fuzzy_search(spark, folder).collect()}
    want = {}
    for d, (w, _, _) in docs.items():
        ds = [lev(t, "kettel") for t in w]
        ds = [x for x in ds if x <= 2]
        if ds:
            want[d] = min(ds)
    assert got == want


def test_moderated_search(spark, corpus):
    folder, _, texts = corpus
    terms = [r[0] for r in oracle.run_sql(
        "WITH v AS (SELECT MAX(version) AS v FROM term_list_versions WHERE readable) "
        "SELECT DISTINCT lower(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) FROM term_list_versions "
        "WHERE version = (SELECT v FROM v) AND line IS NOT NULL", folder) if r[0]]
    rows = oracle.run_sql(
        "SELECT DISTINCT \"partition\", \"offset\", value FROM topic_records WHERE topic = 'products_raw'", folder)
    index = defaultdict(set)
    for part, off, value in rows:
        if value is not None and any(t in value.lower() for t in terms):
            continue
        obj = one_object(value)
        if obj is not None and isinstance(obj.get("name"), str):
            for t in words(obj["name"]):
                index[t].add(f"products_raw+{part}+{off}")
    want = {(cid, d) for cid, text in texts.items() for t in set(words(text)) for d in index.get(t, ())}
    got = {(r.command_id, r.doc_id) for r in jobs.moderated_name_search(spark, folder).collect()}
    assert got == want
