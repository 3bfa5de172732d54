import random

from signalyard.llm.line_dedup import deduplicated_lines

SCHEMA = "doc_id long, text string, line string, id string"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected(rows):
    holders = {}
    for i, text in set(rows):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add((i, text))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k, i=i: len(k) >= 20 and len(holders[k]) >= 3 and i != max(d for d, _ in holders[k])
        kept = [line for line in lines if not gone(key(line))]
        out.append((i, "\n".join(kept) if text is not None else None, len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def run(spark, rows):
    df = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    return sorted(((r.doc.doc_id, r.kept, r.n_lines, r.n_dropped) for r in deduplicated_lines(df).collect()), key=str)


def test_matches_brute_force(spark):
    rng = random.Random(4)
    # Invented lines: shared ones of 19, 20 and more characters with varied case and padding.
    shared = ["x" * 19, "y" * 20, "Ä common line of some length", "Another Common Line, also long", "\x1cnot trimmed at all here"]
    vary = lambda line: rng.choice(["", " ", "\t\x0b"]) + rng.choice([line, line.upper(), line.lower()]) + rng.choice(["", "\r"])
    rows = []
    for i in range(120):
        lines = [vary(rng.choice(shared)) if rng.random() < 0.5 else f"own line {i} {j} with its text" for j in range(rng.choice([1, 3, 150]))]
        rows.append((i, "\n".join(lines)))
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "y" * 20), rows[0], rows[1], (5, "y" * 20)]
    assert run(spark, rows) == expected(rows)


def test_two_holders_keep_their_lines(spark):
    line = "a line that is long enough"
    assert run(spark, [(1, line), (2, line + "\n" + line)]) == [(1, line, 1, 0), (2, line + "\n" + line, 2, 0)]
    assert run(spark, [(1, line), (2, line), (3, f"{line}\n{line}")]) == [(1, "", 1, 1), (2, "", 1, 1), (3, f"{line}\n{line}", 2, 0)]


def test_empty_table_and_missing_ids(spark):
    line = "a line that is long enough"
    assert run(spark, []) == []
    rows = [(None, line), (None, line + "\nx"), (7, line)]
    assert run(spark, rows) == [(7, line, 1, 0), (None, "", 1, 1), (None, "x", 2, 1)]
