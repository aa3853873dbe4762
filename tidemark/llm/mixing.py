"""Mixing sources to target weights by min-cost flow.

Documents may belong to several sources. They are summed up by membership pattern, the set
of sources they belong to, so the flow problem has a node for each pattern and source, not
for each document. A pattern offers its words once for free and again at a price that rises
with each repetition; the cheapest flow that fills every source's quota says how often each
pattern is read for each source. Documents are then selected in a seeded order.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import stored

# A source's documents are dealt into this many slices in seeded order; the mix takes whole slices.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], most: float, total: float | None = None) -> list[float]:
    """Share ``total`` (by default the sum of sizes) by weight, no source above ``most`` times its size.

    What a source can't take is shared among the others by weight, until none is above.
    If every source reaches its limit, the rest of the total stays unused.
    """
    left, out, free = float(sum(sizes) if total is None else total), [0.0] * len(sizes), list(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        over = [i for i in free if unit * weights[i] > most * sizes[i]]
        for i in over or free:
            out[i] = most * sizes[i] if over else unit * weights[i]
            left -= out[i]
        free = [i for i in free if i not in over] if over else []
    return out


def routed(capacity: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[float],
           most: int) -> list[list[float]]:
    """Words that each pattern gives to each of its sources, by successive cheapest paths.

    Pattern i offers ``capacity[i]`` words at a cost of 0, 1, ... ``most - 1`` for their first,
    second and later reading. Costs that rise with each reading spread repetition evenly.
    Quotas that can't be filled are filled as far as possible.
    """
    n, m = len(capacity), len(quotas)
    flow = [dict.fromkeys(sources, 0.0) for sources in members]
    used, need = [0.0] * n, [float(q) for q in quotas]
    holders: list[list[int]] = [[i for i in range(n) if s in flow[i]] for s in range(m)]
    tiny = 1e-9 * max(1.0, sum(need))

    def cheapest(sink: int) -> list[int] | None:
        """Alternating sources and patterns from the sink to a pattern with words to offer."""
        best, queue = {(0, sink): 0}, [(0, 0, sink, (sink,))]
        while queue:
            cost, kind, at, path = heapq.heappop(queue)
            if kind == 2:
                return list(path)
            if cost > best.get((kind, at), cost):
                continue
            if kind == 0:
                steps = [(cost, 1, i) for i in holders[at]]
            else:
                steps = [(cost, 0, s) for s, x in flow[at].items() if x > tiny]
                if capacity[at] and used[at] < most * capacity[at] - tiny:
                    reading = int((used[at] + tiny) // capacity[at])
                    heapq.heappush(queue, (cost + reading, 2, at, path))
            for price, k, to in steps:
                if price < best.get((k, to), price + 1):
                    best[k, to] = price
                    heapq.heappush(queue, (price, k, to, (*path, to)))
        return None

    for sink in range(m):
        while need[sink] > tiny and (path := cheapest(sink)):
            last = path[-1]
            reading = int((used[last] + tiny) // capacity[last])
            amount = min(need[sink], (reading + 1) * capacity[last] - used[last],
                         *(flow[path[k - 1]][path[k]] for k in range(2, len(path), 2)))
            for k in range(1, len(path), 2):
                flow[path[k]][path[k - 1]] += amount
                if k + 1 < len(path):
                    flow[path[k]][path[k + 1]] -= amount
            used[last] += amount
            need[sink] -= amount
    return [[x.get(s, 0.0) for s in range(m)] for x in flow]


def _local(docs: DataFrame, rows: list[tuple], names: list[str]) -> DataFrame:
    """Driver rows as a table whose size Spark knows, so that it is broadcast only while small."""
    kinds = [pa.string(), pa.int64(), pa.float64(), pa.int32(), pa.float64() if names[-1] == "rest" else pa.int32()]
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
    return docs.sparkSession.createDataFrame(pa.table(columns, names))


def mixed(docs: DataFrame, sources: Column, size: Column, key: Column, weights: Sequence[float],
          most: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with a column mix: struct (size, source_size, target, copies).

    ``sources`` is an array of a document's sources; their names, sorted by code point with null
    last, get ``weights`` in turn, from the first again when they run out. The quotas share all
    words by weight, none above ``most`` times its source. ``copies`` says how often the mix
    reads the document, 0 to ``most``; source_size and target add up over its sources. The mix
    comes within half a slice (1/4096 of a pattern's documents, or one document) of its target.

    ``key`` identifies a document; with ``seed`` it sets the order of selection, and equal keys
    are taken together. A document without sources isn't read. A column of ``docs`` that is
    called mix is replaced. One row for each membership pattern reaches the driver.
    """
    names_of = F.array_sort(F.array_distinct(F.transform(sources, lambda s: F.struct(
        s.isNull().alias("missing"), F.coalesce(s, F.lit("")).alias("name")))))
    pattern = F.to_json(F.coalesce(names_of, F.array()))
    part = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(SLICES)).cast("int")
    slices = stored(docs.groupBy(pattern.alias("pattern"), part.alias("slice"))
                    .agg(F.sum(size).alias("size")), "mixing")
    rows = slices.groupBy("pattern").agg(F.sum("size").alias("size")).orderBy("pattern").collect()
    patterns = [[(s["missing"], s["name"]) for s in json.loads(r.pattern)] for r in rows]
    names = sorted({name for own in patterns for name in own})
    members = [[names.index(name) for name in own] for own in patterns]
    sizes = [sum(r.size for r, own in zip(rows, members) if i in own) for i in range(len(names))]
    total = sum(r.size for r, own in zip(rows, members) if own)
    quotas = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], most, total)
    flows = routed([r.size for r in rows], members, quotas, most)

    # Each pattern is read whole as often as its words allow; the rest comes from its first slices.
    plan = [(r.pattern, sum(sizes[i] for i in own), float(sum(quotas[i] for i in own)),
             min(int(sum(flow) / r.size + 1e-9), most) if r.size else 0, float(sum(flow)), r.size)
            for r, flow, own in zip(rows, flows, members)]
    plan = [(*p[:4], max(p[4] - p[3] * p[5], 0.0)) for p in plan]
    columns = ["_pattern", "source_size", "target", "times", "rest"]
    running = F.sum("size").over(Window.partitionBy("pattern").orderBy("slice"))
    last = {r.pattern: r.last for r in
            slices.withColumn("running", running)
            .join(_local(docs, plan, columns), F.col("pattern") == F.col("_pattern"))
            .where("rest > 0 and running - size / 2 <= rest").groupBy("pattern").agg(F.max("slice").alias("last"))
            .collect()}
    chosen = _local(docs, [(*p[:4], last.get(p[0], -1)) for p in plan], [*columns[:4], "last"])
    copies = F.least(chosen["times"] + (part <= chosen["last"]).cast("int"), F.lit(most))
    kept = [docs[c] for c in docs.columns if c.lower() != "mix"]
    return (docs.join(chosen, pattern == chosen["_pattern"])
            .select(*kept, F.struct(size.alias("size"), chosen["source_size"], chosen["target"],
                                    copies.alias("copies")).alias("mix")))
