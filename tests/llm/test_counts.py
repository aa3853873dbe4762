"""Line removal, phrases and source divergence against plain Python, on small documents made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import divergence, lines, phrases
from tidemark.llm.terms import term_counts

SCHEMA = "doc_id long, text string, lang string, source string, row string, lines string, n long, `key.x` string"
WORDS = ["of", "The", "the", "née", "Éa", "x", "zebra", "a1b", "long\tword", "漢字", "q"]


def documents(spark, texts, langs=("aa", "bb", None), sources=("s1", "s2", "s3", None, "")):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, langs[i % len(langs)], sources[i * 7 % len(sources)], "row", "lines", -1, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(seed, n):
    """Made-up texts of few words, so that phrases repeat, with null, empty and blank ones."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, weights=range(1, 12), k=rng.randint(1, 60))) + rng.choice([". ", "\n", ""])
             for _ in range(n)]
    return [None, "", " \n\t", *("".join(rng.choices(texts, k=3)) for _ in range(n)), texts[0], texts[0]]


def lined_texts(seed):
    rng = random.Random(seed)
    common = [c * 20 for c in ("ab", "é-", "Zz", "12")] + ["short", "", "  ", "k" * 39, "ß" * 40]
    texts = ["\n".join(rng.choice(["", " ", "\t\r"]) + rng.choice([str.upper, str.lower])(rng.choice(common))
                       for _ in range(rng.randint(0, 9))) for _ in range(60)]
    return [None, "", "\n\n", "\n".join(["AB" * 20] * 300 + ["tail"] * 200 + ["ab" * 20]), *texts, texts[3]]


def plain_key(line):
    return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def test_repeated_lines_match_plain_python(spark):
    texts = lined_texts(1)
    found = lines.without_repeats(documents(spark, texts))
    rows = found.select("doc_id", "row", "`key.x`", "lines.n_lines", "lines.n_dropped",
                        lines.kept_text(F.col("text"), F.col("lines.keep")).alias("kept")).orderBy("doc_id").collect()
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[plain_key(line)].add(i)
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        own = (text or "").split("\n")
        kept = [x for x in own if not (len(plain_key(x)) >= 40 and len(holders[plain_key(x)]) >= 5
                                       and max(holders[plain_key(x)]) != i)]
        assert (row.row, row["key.x"], row.n_lines, row.n_dropped) == ("row", "x", len(own), len(own) - len(kept))
        assert row.kept == "\n".join(kept)
    assert any(row.n_dropped > 64 for row in rows)


def test_rows_with_one_id_count_as_one_document(spark):
    line = "w" * 40
    rows = [(1, line), (1, line), (2, f"{line}\n2"), (3, line), (None, line), (None, f"x\n{line}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert lines.without_repeats(docs).agg(F.sum("lines.n_dropped")).first()[0] == 0
    found = lines.without_repeats(docs, documents=4).select("doc_id", "lines.n_dropped").collect()
    assert sorted((r.doc_id or 0, r.n_dropped) for r in found) == [(0, 1), (0, 1), (1, 1), (1, 1), (2, 1), (3, 0)]


def plain_phrases(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        chosen = []
        for p, a in f.items():
            if len(p) == 1 or a < 10:
                continue
            if len(p) == 2 and any(len(q) == 3 and b >= 10 and p in (q[:2], q[1:]) and 100 * b >= 50 * a
                                   for q, b in f.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            chosen.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, x[2].decode(), -x[1], x[3], x[4], totals[lang], -x[0])
                for i, x in enumerate(sorted(chosen)[:top])]
    return sorted(out)


def test_pairs_in_tiles_and_as_coordinates():
    rng = np.random.default_rng(5)
    units = rng.integers(1, 1 << 63, 3000, dtype=np.uint64)
    ranked = np.argsort(units[:2500])
    level = phrases.Level(np.zeros(0, dtype=np.uint64), units[:2500][ranked], ranked)
    pairs, want = phrases.PairCounts(level), Counter()
    for _ in range(3):
        first, second = (units[np.minimum(rng.zipf(1.2, 40_000), 3000) - 1] for _ in range(2))
        pairs.add(first, second)
        want.update(zip(first.tolist(), second.tolist()))
        assert not list(pairs.shrink())
    assert len(pairs.tiles) == 1 and pairs.held > 0
    (batch,) = pairs.all()
    columns = [c.to_numpy().view(np.uint64).tolist() for c in batch.columns]
    assert dict(zip(zip(columns[1], columns[2]), columns[3], strict=True)) == want


def test_phrases_match_plain_python(spark):
    docs = documents(spark, sentences(2, 150))
    plain = plain_phrases([(r.text, r.lang) for r in docs.collect()], 25)
    assert sorted(tuple(r) for r in phrases.collocations(docs, top=25).collect()) == plain
    assert len(plain) == 75


def plain_divergence(rows, top):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for row in rows:
        lang, source = row.lang or "", row.source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub(r"[A-Z]", lambda m: m[0].lower(), row.text or ""))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    out = []
    for lang in {x for x, _ in groups}:
        kept = [t for t, n in seen[lang].items() if n >= 3]
        sources = sorted(s for x, s in groups if x == lang)

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[r][t]) ** 2 // p[r][t] for t in kept), r.encode()) for r in sources if r != s]
            own = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def test_divergence_matches_plain_python(spark):
    texts = [*sentences(3, 90), *["only here"] * 2, None]
    docs = documents(spark, texts, ("aa", "bb", None, "cc"))
    more = spark.createDataFrame([(900, None, "dd", "s1"), (901, "1 2", "dd", "s2")], "doc_id long, text string, lang string, source string")
    rows = docs.select(more.columns).union(more)
    found = sorted(tuple(r) for r in divergence.audited(rows, top_terms=4).collect())
    assert found == plain_divergence(rows.collect(), 4)
    assert ("dd", "s1", "pair", "s2", 0, 1) in found


def test_counts_of_a_term_are_stored_side_by_side(spark):
    """Otherwise every source's count of a term takes the space of a whole hash."""
    texts = [" ".join("abcdefghijklmnopqrstuvwxyz")] * 4
    docs = documents(spark, texts, ("aa",), ("s1", "s2", "s3", "s4")).coalesce(1)
    counts, _ = term_counts(docs, ["lang", "source"], "text", divergence.LETTERS_ONLY)
    units = [r.unit for r in spark.read.parquet(*counts.inputFiles()).where("term is null").collect()]
    assert len(units) == 4 * 26
    assert sum(a != b for a, b in zip(units, units[1:])) == 25


def test_only_terms_near_the_top_are_looked_up_by_name(spark):
    found = divergence.audited(documents(spark, sentences(3, 90)), top_terms=1)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The names are cut down before equal ones are put together, which takes a shuffle.
    assert re.search(r"Aggregate \[unit#\d+L, term#\d+\].*\n[^\n]*Join LeftSemi", plan)


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    assert [x.count() for x in (lines.without_repeats(docs), phrases.collocations(docs), divergence.audited(docs))] == [0] * 3
