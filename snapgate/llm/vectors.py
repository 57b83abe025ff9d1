"""Near-duplicate vectors by dual traversal of cover trees.

Vectors link when their cosine is at least a threshold, which on the unit sphere
is a distance of at most ``reach``.  A cover tree nests levels of centres whose
radii halve: every vector lies within a level's radius of its centre, and each
centre belongs to one centre of the level above.  Two trees are compared from
the top: a pair of nodes whose centres are further apart than both covering
radii plus ``reach`` holds no link and is dropped with all below it, the others
are opened, and at the bottom the exact cosine decides.  All open pairs of a level
are compared in a few matrix products.

The vectors are dealt into blocks of bounded size around sampled pivots, the top
level of the tree.  Block pairs are pruned by the same bound, and each remaining
pair is one group of work.  Equal vectors are one node with a count.  A pair of
blocks returns how many links each vector has and enough of the links to connect
what is connected, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgate.llm.graph import components
from snapgate.llm.ordering import settle

BLOCK = 8000  # vectors in a block, about
PIVOTS = 1024  # most pivots, so that they fit every task
RADII = (1.0, 0.5, 0.25, 0.125)  # of the levels below the pivots
BATCH = 512  # rows of a distance matrix at a time
SLACK = 1e-7  # rounding of distances, which is greatest near 0; bounds are widened by it, links are decided by the cosine


def unit_rows(vectors) -> np.ndarray:
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the index of its centre: an earlier one within ``radius``, or itself."""
    near = 1 - radius * radius / 2
    owner, centres = np.arange(len(points)), np.zeros(0, dtype=int)
    for start in range(0, len(points), BATCH):
        rest = np.arange(start, min(start + BATCH, len(points)))
        if len(centres):
            cosine = points[rest] @ points[centres].T
            best = cosine.argmax(axis=1)
            covered = cosine[np.arange(len(rest)), best] >= near
            owner[rest[covered]] = centres[best[covered]]
            rest = rest[~covered]
        close, free = points[rest] @ points[rest].T >= near, np.ones(len(rest), dtype=bool)
        for i in range(len(rest)):
            if free[i]:
                own = free & close[i]
                own[i] = True
                owner[rest[own]] = rest[i]
                free &= ~own
        centres = np.union1d(centres, owner[rest])
    return owner


def cover_path(points: np.ndarray) -> np.ndarray:
    """For each point the centre (index of a point) that covers it at each level."""
    owner, path = np.zeros(len(points), dtype=int), []
    for radius in RADII:
        finer = np.arange(len(points))
        order = np.argsort(owner, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            if len(members) > 1:
                finer[members] = members[_cover(points[members], radius)]
        owner = finer
        path.append(owner)
    return np.stack(path, axis=1)


class CoverTree:
    """Nested levels over unit vectors, the coarsest first.  Level k has
    ``centres[k]`` (point indices), their covering ``radii[k]`` and ``node[k]``,
    the place in ``centres[k]`` of each point's centre.

    A level is left out if it has more than half as many nodes as the one below:
    it would cost more than it can rule out.
    """

    def __init__(self, points: np.ndarray, path: np.ndarray):
        self.points, self.centres, self.radii, self.node = points, [], [], []
        below = len(points)
        for owner in path.T[::-1]:
            centres, node = np.unique(owner, return_inverse=True)
            if 2 * len(centres) > below:
                continue
            below = len(centres)
            radii = np.zeros(below)
            np.maximum.at(radii, node, _distance(np.einsum("ij,ij->i", points, points[owner])))
            self.centres.insert(0, centres)
            self.radii.insert(0, radii)
            self.node.insert(0, node)


def open_nodes(a: CoverTree, b: CoverTree, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(open, node of a's points, node of b's points): which pairs of nodes may
    hold a link, after a dual traversal from the top.

    Where one tree has fewer levels than the other, its lowest waits for the other's."""
    top_a, top_b = np.zeros(len(a.points), dtype=int), np.zeros(len(b.points), dtype=int)
    may_link = np.ones((1, 1), dtype=bool)
    for level in range(max(len(a.centres), len(b.centres)) if a.centres and b.centres else 0):
        i, j = min(level, len(a.centres) - 1), min(level, len(b.centres) - 1)
        up_a, up_b = top_a[a.centres[i]], top_b[b.centres[j]]
        rows = np.flatnonzero(may_link.any(axis=1)[up_a])
        columns = np.flatnonzero(may_link.any(axis=0)[up_b])
        opened = np.zeros((len(up_a), len(up_b)), dtype=bool)
        for start in range(0, len(rows), BATCH):
            own = rows[start : start + BATCH]
            apart = _distance(a.points[a.centres[i][own]] @ b.points[b.centres[j][columns]].T)
            near = apart <= a.radii[i][own][:, None] + b.radii[j][columns] + reach + SLACK
            opened[np.ix_(own, columns)] = near & may_link[np.ix_(up_a[own], up_b[columns])]
        may_link, top_a, top_b = opened, a.node[i], b.node[j]
    return may_link, top_a, top_b


def links_between(a: CoverTree, b: CoverTree, cosine: float, weight_a: np.ndarray, weight_b: np.ndarray):
    """How many vectors each point of ``a`` and of ``b`` links with in the other
    tree, and pairs (point of a, point of b) that connect all that is linked.
    With ``a`` and ``b`` the same tree, a point does not link with itself."""
    count_a, count_b, joined = np.zeros(len(a.points), dtype=int), np.zeros(len(b.points), dtype=int), [np.zeros((0, 2), dtype=int)]
    may_link, node_a, node_b = open_nodes(a, b, float(np.sqrt(2 - 2 * cosine)))
    order = np.argsort(node_a, kind="stable")
    order = order[may_link.any(axis=1)[node_a[order]]]
    for start in range(0, len(order), BATCH):
        rows = order[start : start + BATCH]
        columns = np.flatnonzero(may_link[np.unique(node_a[rows])].any(axis=0)[node_b])
        linked = a.points[rows] @ b.points[columns].T >= cosine
        if a is b:
            linked &= rows[:, None] != columns
        some, others = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if len(some):
            linked, rows, columns = linked[np.ix_(some, others)], rows[some], columns[others]
            count_a[rows] += linked @ weight_b[columns]
            count_b[columns] += weight_a[rows] @ linked
            joined.append(_spanning_pairs(linked, rows, columns))
    return count_a, count_b, np.concatenate(joined)


def _spanning_pairs(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """A few of the linked pairs that join the same rows and columns: each new
    row reached through a column already reached, and the other way round."""
    found, rows_left, columns_left = [], linked.any(axis=1), linked.any(axis=0)
    while rows_left.any():
        fresh_rows, fresh_columns = np.array([rows_left.argmax()]), np.zeros(0, dtype=int)
        rows_left[fresh_rows] = False
        while len(fresh_rows) or len(fresh_columns):
            reached = linked[fresh_rows][:, columns_left]
            hit = np.flatnonzero(columns_left)[reached.any(axis=0)]
            found.append(np.column_stack((rows[fresh_rows[linked[fresh_rows][:, hit].argmax(axis=0)]], columns[hit])) if len(hit) else np.zeros((0, 2), dtype=int))
            columns_left[hit] = False
            through = linked[:, hit][rows_left]
            back = np.flatnonzero(rows_left)[through.any(axis=1)]
            if len(back):
                found.append(np.column_stack((rows[back], columns[hit[linked[back][:, hit].argmax(axis=1)]])))
            rows_left[back] = False
            fresh_rows, fresh_columns = back, hit[:0]
    return np.concatenate(found)


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vectors`` (vec_id: long, embedding: array of numbers) to ``vec_id,
    n_links, component_id, kept``, one row per row.

    ``n_links`` counts the other vectors whose cosine, in double precision, is at
    least ``cosine``; ``component_id`` is the smallest vec_id that links reach,
    its own included; ``kept`` marks the vectors that have that id.  A vector
    that is null, empty, zero or holds a null or a value that is not finite
    links with nothing, and so do vectors of different lengths.  Repeated rows
    and ids are vectors of their own.
    """
    spark = vectors.sparkSession
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    usable = F.coalesce(F.expr(f"size(embedding) > 0 AND {finite} AND exists(embedding, x -> x <> 0)"), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    nodes = (
        rows.filter("embedding IS NOT NULL")
        .groupBy("embedding")
        .agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("least"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = settle(nodes, "vectors")
    compared = settle(_compare_blocks(_deal_blocks(nodes, float(np.sqrt(2 - 2 * cosine))), cosine), "links")
    counts = compared.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    links = compared.filter("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b"))
    roots = components(links).withColumnRenamed("root", "_root")
    rooted = nodes.join(roots, "node", "left").withColumn("_root", F.coalesce("_root", "node"))
    least = rooted.groupBy("_root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "_root").join(counts, "node", "left")
    named = named.select("embedding", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _deal_blocks(nodes: DataFrame, reach: float) -> DataFrame:
    """``low, high, block, node, embedding, weight, path``: each vector once for every
    pair of blocks (low, high) that includes its own and may hold a link, with its
    place in its block's cover tree.

    A block has about BLOCK vectors around one pivot.  Only the pivots and a row
    of figures for each of them pass through the driver.
    """
    wanted = min(PIVOTS, -(-nodes.count() // BLOCK))
    pivots = [r[0] for r in nodes.orderBy(F.xxhash64("embedding")).limit(wanted).select("embedding").collect()]
    if not pivots:
        return nodes.selectExpr("0 AS low", "0 AS high", "0 AS block", "node", "embedding", "weight", "array(0) AS path")
    same = {len(p): np.array([i for i, q in enumerate(pivots) if len(q) == len(p)]) for p in pivots}
    known = {width: unit_rows([pivots[i] for i in own]) for width, own in same.items()}

    @F.pandas_udf("pivot int, away double")
    def nearest(column: pd.Series) -> pd.DataFrame:
        found = []
        for vector in column:
            if len(vector) not in known:
                found.append((0, 2.0))  # no pivot of this length: as far away as can be
                continue
            cosines = known[len(vector)] @ unit_rows([vector])[0]
            found.append((int(same[len(vector)][cosines.argmax()]), float(_distance(cosines.max()))))
        return pd.DataFrame(found, columns=["pivot", "away"])

    dealt = settle(nodes.select("node", "embedding", "weight", nearest("embedding").alias("at")), "blocks")
    cells = dealt.groupBy("at.pivot").agg(F.count(F.lit(1)).alias("n"), F.max("at.away").alias("radius")).orderBy("pivot").collect()
    parts = [-(-c["n"] // BLOCK) for c in cells]
    first = np.concatenate(([0], np.cumsum(parts)))
    plan = []
    for i, a in enumerate(cells):
        partners = []
        for j, b in enumerate(cells):
            p, q = pivots[a["pivot"]], pivots[b["pivot"]]
            apart = float(_distance(unit_rows([p])[0] @ unit_rows([q])[0])) if len(p) == len(q) else 0.0
            if apart <= a["radius"] + b["radius"] + reach + SLACK:
                partners += range(int(first[j]), int(first[j + 1]))
        plan.append((a["pivot"], int(first[i]), parts[i], partners))
    plan = nodes.sparkSession.createDataFrame(plan, "pivot int, first int, parts int, partners array<int>")
    block = (F.col("first") + F.pmod(F.xxhash64("node"), F.col("parts"))).cast("int")
    blocks = dealt.join(F.broadcast(plan), F.col("at.pivot") == F.col("pivot")).select(
        "node", "embedding", "weight", block.alias("block"), "pivot"
    )
    placed = settle(blocks.groupBy("block").applyInPandas(_grow_tree, f"{PLACED}, pivot int"), "trees")
    return (
        placed.join(F.broadcast(plan.select("pivot", "partners")), "pivot")
        .withColumn("partner", F.explode("partners"))
        .select(F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), *PLACED_COLUMNS)
    )


PLACED = "block int, node long, embedding array<double>, weight long, path array<int>"
PLACED_COLUMNS = [field.split()[0] for field in PLACED.split(", ")]


def _grow_tree(block: pd.DataFrame) -> pd.DataFrame:
    """Adds each vector's ``path`` through its block's cover tree: the nodes of its centres.

    Each length of vectors has a tree of its own."""
    path = pd.Series(index=block.index, dtype=object)
    for _, own in block.groupby(block["embedding"].map(len)):
        nodes = own["node"].to_numpy()
        place = np.argsort(np.argsort(nodes))
        path.loc[own.index] = pd.Series(list(place[cover_path(unit_rows(own["embedding"]))]), index=own.index, dtype=object)
    return block.assign(path=path)[[*PLACED_COLUMNS, "pivot"]]


def _compare_blocks(dealt: DataFrame, cosine: float) -> DataFrame:
    """``node, n_links, other``: partial link counts, and with ``other`` set
    links that connect the same nodes as all of them do."""

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, rows in pair.groupby(pair["embedding"].map(len)):
            sides = [own for _, own in rows.groupby("block")]
            if len(sides) < 2 and pair["low"].iloc[0] != pair["high"].iloc[0]:
                continue
            # Paths number a block's vectors in the order of their nodes.
            sides = [own.sort_values("node") for own in sides]
            trees = [CoverTree(unit_rows(own["embedding"]), np.stack(own["path"])) for own in sides]
            node, weight = [own["node"].to_numpy() for own in sides], [own["weight"].to_numpy() for own in sides]
            count_a, count_b, joined = links_between(trees[0], trees[-1], cosine, weight[0], weight[-1])
            found.append(pd.DataFrame({"node": node[0], "n_links": count_a}))
            if len(sides) > 1:
                found.append(pd.DataFrame({"node": node[1], "n_links": count_b}))
            found.append(pd.DataFrame({"node": node[0][joined[:, 0]], "n_links": 0, "other": node[-1][joined[:, 1]]}))
        if not found:
            return pd.DataFrame({"node": [], "n_links": [], "other": []})
        every = pd.concat(found)
        every["other"] = every["other"].astype("Int64")
        return every[(every["n_links"] > 0) | every["other"].notna()]

    return dealt.groupBy("low", "high").applyInPandas(compare, "node long, n_links long, other long")
