"""Removal of repeated passages against a plain version, and defined results for odd rows."""

import os
import re

from marketflow.llm import repeated_lines


def plain(rows):
    """Cleaned texts of documents in order, window by window."""
    first, gone, split = {}, {i: set() for i, _ in rows}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        split[i] = [re.split(r"""(?<=[.!?…])(?=\s)|(?<=[.!?…]["'”’»)\]])(?=\s)""", x) for x in (text or "").split("\n")]
        filled = [(n, k, x.strip()) for n, line in enumerate(split[i]) for k, x in enumerate(line) if x.strip()]
        for at in range(len(filled)):
            for size in (1, 2, 3):
                window = tuple(x for *_, x in filled[at : at + size])
                if len(window) < size or size < 3 and len(" ".join(window).split()) < 50:
                    continue
                here = first.setdefault(window, (i, at))
                if here != (i, at):
                    gone[i] |= {filled[k][:2] for k in range(at, at + size) if not (here[0] == i and k < here[1] + size)}
    return {i: t if not gone[i] else left(split[i], gone[i]) for i, t in rows}


def left(lines, gone):
    """Lines that lose all their sentences go; white space at a cut doesn't matter."""
    kept = [[x for k, x in enumerate(line) if (n, k) not in gone] for n, line in enumerate(lines)]
    return "\n".join("".join(x) for x, line in zip(kept, lines) if "".join(x).strip() or not "".join(line).strip())


def trimmed(texts):
    return {i: t and [x.strip() for x in t.split("\n")] for i, t in texts.items()}


PASSAGE = "one passage\nof several\n\nlines that\nmany share"
ROWS = [
    (1, f"start\n{PASSAGE}\nend"), (2, f"other\n{PASSAGE}"), (3, PASSAGE), (4, "one passage\nof several\nalone"), (5, None),
    (6, ""), (7, "a\na\na\na\na\nb"), (8, "a\na\na"), (9, "x\ny\nx\ny\nx\ny\nz"), (10, "\n\n"), (11, "line\n" * 20_000),
] + [(100 + i, f"own {i}\n{PASSAGE}\nown again {i}") for i in range(100)]


def test_matches_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in ROWS], "doc_id long, text string, removed string")
    got = repeated_lines.without_repeated_lines(spark, docs).collect()
    assert {r.doc_id: r.text for r in got} == plain(ROWS) and len(got) == len(ROWS)
    assert next(r for r in got if r.doc_id == 2).removed == [1, 2, 4, 5]


def test_real_documents(spark, test_data_dir):
    docs = spark.read.parquet(os.path.join(test_data_dir, "odd", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = repeated_lines.without_repeated_lines(spark, docs)
    assert got.columns == [*docs.columns, "removed", "n_lines"]
    assert trimmed({r.doc_id: r.text for r in got.collect()}) == trimmed(plain(rows))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, PASSAGE), (1, PASSAGE), (None, "p\nq\nr")], "doc_id long, text string")
    assert sorted(r.text for r in repeated_lines.without_repeated_lines(spark, docs).collect()) == [PASSAGE, PASSAGE, "p\nq\nr"]
    assert repeated_lines.without_repeated_lines(spark, docs.limit(0)).count() == 0


def test_passages_inside_a_line(spark):
    several = " ".join(" ".join(f"w{i}x{k}" for k in range(10)) + "." for i in range(5))
    single = " ".join(f"v{k}" for k in range(50)) + "."
    rows = [(1, f"Start here. {several} Then on."), (2, f"Other start! {several} Other end.\nLast line"), (3, several),
            (4, f"One. {single} Two."), (5, f"Three. {single}"), (6, f"{single}\nFour")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed, r.n_lines) for r in repeated_lines.without_repeated_lines(spark, docs).collect()}
    assert got == {1: (rows[0][1], [], 1), 2: ("Other start! Other end.\nLast line", [], 2), 3: ("", [0], 1),
                   4: (rows[3][1], [], 1), 5: ("Three.", [], 1), 6: ("Four", [0], 2)}
