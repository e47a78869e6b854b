"""Region-confined second-order (node2vec) random walks.

Having stepped ``prev -> cur``, a candidate ``next`` weighs ``1/p`` if it is
``prev``, ``1`` if it is also a neighbour of ``prev`` and ``1/q`` otherwise
(Grover and Leskovec, KDD 2016).  Walks never leave their region: they move
only along internal edges.

Scale design.  A walker is one small row ``(level, start, walk_no, prev, cur,
deg)``.  A path isn't carried from step to step.  Every few hops, the vertices
passed since the last write are written as one leg, and the legs are joined at
the end, so the data moved is linear in the walk length.  Neighbours are looked up in an *indexed adjacency*
``(level, src, idx, dst)``: a uniform draw picks ``idx`` and one equi-join
finds the neighbour, so a hub is spread over as many tasks as its edges need.
Biased steps first draw the kind of the next vertex and then its place among
those of its kind.  Where they are is worked out once for each edge, so any p and
q take the same two joins a step.  Each leg is written to the shared checkpoint
folder, so the plan never grows and a lost executor costs one leg.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphvec.functions.random import uniform
from graphvec.session import Scratch

WALKER_KEY = ["level", "start", "walk_no"]
# Neighbour lists longer than this are split into chunks before numbering.
CHUNK = 4096
# Largest adjacency (rows) that walk steps broadcast; beyond it both sides shuffle on the join key.
BROADCAST_ADJ_ROWS = 2_000_000
# ... and only when the walker table has at least this many rows per adjacency row,
BROADCAST_RATIO = 16
# ... except that an adjacency this small is always broadcast (a cached layout costs more).
TINY_ADJ_ROWS = 50_000


def _validate(walk_length, walks_per_vertex, p, q):
    if walk_length is None or walk_length < 1:
        raise ValueError("walk_length must be at least 1")
    if walks_per_vertex is None or walks_per_vertex < 1:
        raise ValueError("walks_per_vertex must be at least 1")
    if p is None or q is None or not (p > 0) or not (q > 0):
        raise ValueError("p and q must be positive")


def with_level(df: DataFrame, level: int = 1) -> DataFrame:
    return df if "level" in df.columns else df.withColumn("level", F.lit(level))


def _numbered(rows: DataFrame, keys: list[str], order: str, total: str) -> DataFrame:
    """``rows`` with ``idx``, their number from 0 among those with the same ``keys``, of which there are ``total``."""
    nch = F.greatest(F.lit(1), F.ceil(F.col(total) / F.lit(CHUNK))).cast("long")
    c = (
        rows.withColumn("chunk", F.pmod(F.xxhash64(order), nch))
        # A join leaves the rows of a common key in one partition, which the window below would accept.
        .repartition(*keys, "chunk")
    )
    c = c.withColumn("rn", F.row_number().over(Window.partitionBy(*keys, "chunk").orderBy(order)) - 1)
    sizes = c.groupBy(*keys, "chunk").agg(F.count("*").alias("size"))
    before = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    off = sizes.withColumn("off", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    return c.join(off, [*keys, "chunk"]).withColumn("idx", (F.col("off") + F.col("rn")).cast("long")).drop("chunk", "rn", "off")


def indexed_adjacency(internal: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number every vertex's neighbours ``0 .. deg - 1`` without one task per vertex.

    ``internal`` is ``(level, region, src, dst)``.  Returns ``(adj, deg)``
    with ``adj = (level, region, src, idx, dst, deg_dst)`` and ``deg = (level, id,
    region, deg)``.  A vertex's neighbours are split into hash chunks of
    about :data:`CHUNK` before numbering, so even a hub holding a third of
    all edges is numbered by many tasks.
    """
    e = internal.select("level", "region", "src", "dst").dropDuplicates(["level", "src", "dst"])
    deg = e.groupBy("level", F.col("src").alias("id")).agg(
        F.first("region").alias("region"), F.count("*").alias("deg")
    )
    c = _numbered(e.join(deg.select("level", F.col("id").alias("src"), "deg"), ["level", "src"]), ["level", "src"], "dst", "deg")
    adj = (
        c.select("level", "region", "src", "idx", "dst")
        .join(deg.select("level", F.col("id").alias("dst"), F.col("deg").alias("deg_dst")), ["level", "dst"], "left")
        .select("level", "region", "src", "idx", "dst", F.coalesce("deg_dst", F.lit(0)).cast("long").alias("deg_dst"))
    )
    return adj, deg


def written_adjacency(internal: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The tables of :func:`indexed_adjacency`, written; ``internal`` is worked out only once for both."""
    adj = scratch.write(indexed_adjacency(internal)[0], "adjacency")
    deg = adj.groupBy("level", F.col("src").alias("id")).agg(F.first("region").alias("region"), F.count("*").alias("deg"))
    return adj.drop("region"), scratch.write(deg, "degrees")


def co_partitioned(adj: DataFrame) -> DataFrame:
    """The adjacency hash-partitioned on the step join key and cached.

    Every step then shuffles only the walkers onto this layout; the
    adjacency itself is not moved again.  The cache is rebuilt from the
    written table if an executor is lost.
    """
    n = int(adj.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return adj.repartition(n, "level", "src", "idx").persist(StorageLevel.MEMORY_AND_DISK)


def walk_starts(deg: DataFrame, walks_per_vertex: int) -> DataFrame:
    """Walkers ``(level, region, start, walk_no, prev, cur, deg)``: ``walks_per_vertex`` per vertex."""
    return deg.where(F.col("deg") > 0).select(
        "level",
        "region",
        F.col("id").alias("start"),
        F.explode(F.sequence(F.lit(1), F.lit(int(walks_per_vertex)))).alias("walk_no"),
        F.lit(None).cast("long").alias("prev"),
        F.col("id").alias("cur"),
        F.col("deg"),
    )


def first_step(walkers: DataFrame, adj: DataFrame, seed: int, small_adjacency: bool | None = None) -> DataFrame:
    """The first hop of one-vertex walkers: uniform over the start's neighbours, ignoring p and q."""
    return step_walkers(walkers, adj, 1.0, 1.0, seed, 2, small_adjacency=small_adjacency)


def sample_step(walkers: DataFrame, adj: DataFrame, p: float, q: float, seed: int, step: int,
                small_adjacency: bool | None = None) -> DataFrame:
    """Extend every walker by one node2vec-biased hop (see :func:`step_walkers`)."""
    return step_walkers(walkers, adj, p, q, seed, step, small_adjacency=small_adjacency)


def _take(walkers: DataFrame, adj: DataFrame, small: bool = False) -> DataFrame:
    """Look up the neighbour ``idx`` of every walker's vertex."""
    a = adj.select("level", F.col("src").alias("cur"), "idx", F.col("dst").alias("next"), "deg_dst")
    # The adjacency is the static side of every step: broadcast it when its size is checked small,
    # so the walkers, which grow with the data, are never the side shipped to every task.
    return walkers.join(F.broadcast(a) if small else a, ["level", "cur", "idx"]).drop("idx")


def shared_places(adj: DataFrame) -> DataFrame:
    """``(level, prev, cur, common, back)``: where in ``cur``'s neighbour list a biased step needs to look.

    ``common`` has the places of the neighbours that ``prev`` has too, and
    ``back`` that of ``prev`` itself, null if no edge leads back.  Each edge is
    checked from the end with fewer neighbours, so a hub's list is never read
    for each of its edges.
    """
    out = adj.select("level", F.col("src").alias("v"), F.col("dst").alias("x"), F.col("idx").cast("long").alias("at"))
    deg = adj.groupBy("level", F.col("src").alias("prev")).agg(F.count("*").alias("deg_prev"))
    steps = adj.select("level", F.col("src").alias("prev"), F.col("dst").alias("cur"), "deg_dst").join(deg, ["level", "prev"])
    from_prev = F.col("deg_prev") <= F.col("deg_dst")
    ends = steps.select(
        "level", "prev", "cur", from_prev.alias("from_prev"),
        F.when(from_prev, F.col("prev")).otherwise(F.col("cur")).alias("v"),
        F.when(from_prev, F.col("cur")).otherwise(F.col("prev")).alias("other"),
    )
    met = ends.join(out, ["level", "v"]).join(out.select("level", F.col("v").alias("other"), "x", F.col("at").alias("other_at")), ["level", "other", "x"])
    place = F.when(F.col("from_prev"), F.col("other_at")).otherwise(F.col("at"))
    common = met.groupBy("level", "prev", "cur").agg(F.array_sort(F.collect_list(place)).alias("common"))
    back = out.select("level", F.col("v").alias("cur"), F.col("x").alias("prev"), F.col("at").alias("back"))
    return (
        steps.select("level", "prev", "cur")
        .join(common, ["level", "prev", "cur"], "left")
        .join(back, ["level", "prev", "cur"], "left")
        .withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
    )


def _biased_place(p: float, q: float, kind: Column, own: Column) -> Column:
    """The place of the next vertex, from two uniform draws: one for its kind, one within the kind."""
    n_common, has_back = F.size("common"), F.col("back").isNotNull()
    n_outward = F.col("deg") - n_common - has_back.cast("long")
    w_back, w_common = F.when(has_back, F.lit(1.0 / p)).otherwise(0.0), n_common.cast("double")
    drawn = kind * (w_back + w_common + n_outward / F.lit(float(q)))

    def within(n: Column) -> Column:
        return F.least(F.floor(own * n), n - 1).cast("long")

    # Counting up past every place that is taken gives the n-th of the places left.
    taken = F.array_sort(F.when(has_back, F.array_append("common", F.col("back"))).otherwise(F.col("common")))
    outward = F.aggregate(taken, within(n_outward), lambda at, x: F.when(x <= at, at + 1).otherwise(at))
    nothing_else = (n_common == 0) & (n_outward == 0)
    return (
        F.when(has_back & ((drawn < w_back) | nothing_else), F.col("back"))
        .when((n_common > 0) & ((drawn < w_back + w_common) | (n_outward == 0)), F.try_element_at("common", (within(n_common) + 1).cast("int")))
        .otherwise(outward)
    )


_STEP_COLS = {"prev", "cur", "deg", "next", "deg_dst", "idx"}


def _advance(chosen: DataFrame) -> DataFrame:
    """Move to the chosen neighbour, keeping all columns that tell one walker from another or its past."""
    kept = [c for c in chosen.columns if c not in _STEP_COLS]
    return chosen.select(*kept, F.col("cur").alias("prev"), F.col("next").alias("cur"), F.col("deg_dst").alias("deg"))


def step_walkers(
    walkers: DataFrame,
    adj: DataFrame,
    p: float,
    q: float,
    seed: int,
    step: int,
    shared: DataFrame | None = None,
    small_adjacency: bool | None = None,
) -> DataFrame:
    """Move every walker one hop: uniform on the first hop or when ``p = q = 1``, else node2vec-biased.

    ``step`` is the 1-based position of the vertex being drawn.  Walkers at
    a vertex without usable edges are dropped.  Returns walkers with
    ``prev = cur`` and ``cur = next``.  ``shared`` is :func:`shared_places` of
    ``adj``, for callers that take many steps.
    """
    live = walkers.where(F.col("deg") > 0)
    small = adj.count() <= BROADCAST_ADJ_ROWS if small_adjacency is None else small_adjacency
    keys = ("level", "start", "walk_no", F.lit(step))
    own = uniform(seed, "step", *keys, F.lit(0))
    place = F.least(F.floor(own * F.col("deg")).cast("long"), F.col("deg") - 1)
    if p == 1.0 and q == 1.0:
        return _advance(_take(live.withColumn("idx", place), adj, small))
    known = live.join(shared_places(adj) if shared is None else shared, ["level", "prev", "cur"], "left")
    biased = F.when(F.col("prev").isNull(), place).otherwise(_biased_place(p, q, uniform(seed, "kind", *keys), own))
    return _advance(_take(known.withColumn("idx", biased).drop("common", "back"), adj, small))


# Hops in one leg.  In longer legs, more passed vertices move along with each walker; in shorter
# ones, the walker's key is written and joined more often.
LEG_HOPS = 3


def walk_legs(walkers: DataFrame, adj: DataFrame, walk_length: int, p: float, q: float, seed: int, small: bool,
              scratch: Scratch) -> list[DataFrame]:
    """The written legs of all walks: ``(level, start, walk_no, v2, v3, ...)``, the first one with ``region``.

    ``v2`` is the second vertex of a walk.  A walker that reaches a dead end is missing from that leg on.
    """
    shared = None if p == q == 1.0 else scratch.write(shared_places(adj), "shared")
    legs, passed = [], []
    for s in range(2, walk_length + 1):
        walkers = step_walkers(walkers, adj, p, q, seed, s, shared, small)
        if passed:
            walkers = walkers.withColumn(passed[-1], F.col("prev"))
        passed.append(f"v{s}")
        if len(passed) == LEG_HOPS or s == walk_length:
            # Where a walker came from is the vertex before its last, so it isn't written twice.
            leg = scratch.write(walkers.withColumnRenamed("cur", passed[-1]).drop("prev"), f"leg-{s}")
            legs.append(leg.drop("deg"))
            if s < walk_length:
                walkers = leg.select(*WALKER_KEY, F.col(passed[-2]).alias("prev"), F.col(passed[-1]).alias("cur"), "deg")
            passed = []
    return legs


def join_legs(legs: list[DataFrame], walk_length: int) -> DataFrame:
    """``(level, region, start, walk_no, path)`` of the walkers that finished all ``legs``."""
    walks = reduce(lambda a, b: a.join(b, WALKER_KEY), legs)
    return walks.select("level", "region", "start", "walk_no", F.array("start", *[f"v{s}" for s in range(2, walk_length + 1)]).alias("path"))


def random_walks(
    internal: DataFrame,
    walk_length: int = 20,
    walks_per_vertex: int = 20,
    p: float = 1.0,
    q: float = 1.0,
    seed: int = 0,
    mode: str = "single",
    max_walks_per_part: int | None = None,
    edge_cap: int | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Walks ``(level, region, start, walk_no, path)`` over internal edges ``(level, region, src, dst)``.

    Pass both directions of each edge for undirected walks, or only
    ``src -> dst`` for directed ones (walkers at a dead end are dropped).
    ``mode="single"`` keeps one successor per walker; ``mode="branching"``
    forks paths by independent coin flips (see :func:`branching_walks`).
    Only walks of exactly ``walk_length`` vertices are returned; with
    ``max_walks_per_part`` each region keeps at most that many, chosen at
    random.
    """
    _validate(walk_length, walks_per_vertex, p, q)
    mode = (mode or "").strip().lower()
    if mode not in ("single", "branching"):
        raise ValueError("mode must be single or branching")
    spark = internal.sparkSession
    scratch = scratch or Scratch(spark, "walks")
    internal = with_level(internal)
    adj, deg = written_adjacency(internal, scratch)
    # Broadcast the adjacency only when it is small and much smaller than the walker table;
    # otherwise lay it out once on the join key so each step moves only the walkers.
    n_adj = adj.count()
    n_walkers = deg.where(F.col("deg") > 0).count() * walks_per_vertex
    small = n_adj <= TINY_ADJ_ROWS or (n_adj <= BROADCAST_ADJ_ROWS and n_adj * BROADCAST_RATIO <= n_walkers)
    if not small:
        adj = co_partitioned(adj)
    if mode == "branching":
        walks = branching_walks(adj, deg, walk_length, walks_per_vertex, p, q, seed, edge_cap or walks_per_vertex, scratch, small)
    else:
        starts = walk_starts(deg, walks_per_vertex)
        legs = walk_legs(starts, adj, walk_length, p, q, seed, small, scratch)
        walks = join_legs(legs or [starts], walk_length)
    if not small:
        # The walks are read from written tables; the cached layout is no longer needed.
        adj.unpersist()
    if max_walks_per_part is not None:
        walks = scratch.write(walks, "walks")
        walks = cap_walks_per_partition(walks, max_walks_per_part, seed)
    return walks


# Walks that are ranked together where a region's cap falls, about.
CELL_WALKS = 1000


def cap_walks_per_partition(walks: DataFrame, n: int, seed: int = 0, region_col: str = "region") -> DataFrame:
    """At most ``n`` walks per ``(level, region)``, chosen by a seeded draw.

    The ``n`` smallest draws of each region stay.  Draws are counted in cells of
    about ``CELL_WALKS`` walks.  All walks below the cell that the ``n``-th draw
    falls in stay as they are, and only those in it are ranked, so no task ranks
    a whole region, whatever ``n`` is.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = [c for c in ("level",) if c in walks.columns] + [region_col]
    order = uniform(seed, "partcap", *[F.col(c) for c in keys], F.col("start"), F.xxhash64(F.col("path")))
    # A string key per group compares null regions as equal in the joins below.
    key = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in keys])
    drawn = walks.withColumn("_u", order).withColumn("_k", key)
    cells = drawn.groupBy("_k").agg(F.ceil(F.count("*") / CELL_WALKS).alias("_cells"))
    placed = drawn.join(cells, "_k").withColumn("_cell", F.floor(F.col("_u") * F.col("_cells")))
    up_to = F.sum("_n").over(Window.partitionBy("_k").orderBy("_cell"))
    counts = placed.groupBy("_k", "_cell").agg(F.count("*").alias("_n")).withColumn("_left", n - up_to + F.col("_n"))
    last = counts.where((F.col("_left") > 0) & (F.col("_left") <= F.col("_n"))).select("_k", F.col("_cell").alias("_last"), "_left")
    bounded = placed.join(last, "_k", "left")
    whole = bounded.where(F.col("_last").isNull() | (F.col("_cell") < F.col("_last")))
    by_draw = Window.partitionBy("_k").orderBy("_u", "start", "path")
    split = bounded.where(F.col("_cell") == F.col("_last")).withColumn("_r", F.row_number().over(by_draw)).where("_r <= _left")
    return whole.select(*walks.columns).unionByName(split.select(*walks.columns))


def _distinct_places(total: Column, n: int, draw) -> Column:
    """``n`` different numbers below ``total``, or all if fewer; every such set is equally likely (Floyd's sampling).

    ``draw(j)`` is a uniform draw for the number ``j``.
    """

    def take(got: Column, j: Column) -> Column:
        at = F.least(F.floor(draw(j) * (j + 1)).cast("long"), j)
        return F.array_append(got, F.when(F.array_contains(got, at), j).otherwise(at))

    return F.aggregate(F.sequence(F.greatest(total - n, F.lit(0)), total - 1), F.array().cast("array<long>"), take)


def _drawn_extensions(paths: DataFrame, edges: DataFrame, n: int, seed: int) -> DataFrame:
    """For every edge and path length, ``n`` random paths that end where the edge begins, extended by it."""
    keys = [*[c for c in ("level",) if c in paths.columns], "_b", "_len"]
    ends = paths.withColumn("_b", F.element_at("path", -1)).withColumn("_len", F.size("path"))
    counts = ends.groupBy(*keys).agg(F.count("*").alias("_total"))
    placed = _numbered(ends.join(counts, keys), keys, "path", "_total").drop("_total")
    steps = edges.select(*[c for c in keys if c == "level"], F.col("src").alias("_b"), F.col("dst").alias("_c"))
    places = _distinct_places(F.col("_total"), n, lambda j: uniform(seed, "extend", *keys, "_c", j))
    drawn = steps.join(counts, [k for k in keys if k != "_len"]).select(*keys, "_c", F.explode(places).alias("idx"))
    return drawn.join(placed, [*keys, "idx"]).withColumn("path", F.array_append("path", F.col("_c"))).select(*paths.columns)


def cap_walks_per_edge(paths: DataFrame, n: int, seed: int = 0, edges: DataFrame | None = None) -> DataFrame:
    """At most ``n`` in-flight paths per last edge, longer paths first, ties by a seeded draw.

    With distinct ``edges`` ``(src, dst)``, every path extended by any edge from its end is in
    flight too.  A vertex of many edges has that number squared of such
    paths, so only the ``n`` that an edge can keep are drawn and built.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if edges is not None:
        paths = paths.unionByName(_drawn_extensions(paths, edges, n, seed))
    last = F.element_at("path", -1)
    before = F.element_at("path", -2)
    keys = [c for c in ("level",) if c in paths.columns]
    df = paths.withColumn("_b", before).withColumn("_c", last)
    order = uniform(seed, "edgecap", F.to_json(F.col("path")))
    w = Window.partitionBy(*keys, "_b", "_c").orderBy(F.size("path").desc(), order, F.col("path"))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r", "_b", "_c")


def completed_walks(walks: DataFrame, walk_length: int) -> DataFrame:
    """Walks that reached ``walk_length`` vertices; shorter ones stopped at a dead end."""
    return walks.where(F.size("path") == walk_length)


def transition_probs(internal: DataFrame, p: float, q: float) -> DataFrame:
    """``(prev, cur, next, kind, prob)`` for every two-hop step inside a region.

    ``kind`` is ``return`` (next = prev, tested first), ``common`` (next also
    neighbours prev) or ``outward``; ``prob`` is the weight over the sum of
    weights of that ``(prev, cur)``.  The output has one row per wedge, so
    it is for inspection; the walks never materialise it.  What ``prev`` and
    ``cur`` share is worked out for each edge, from the end with fewer
    neighbours, so wedges appear only in the last join and aren't shuffled after it.
    """
    if not (p > 0 and q > 0):
        raise ValueError("p and q must be positive")
    scratch = Scratch(internal.sparkSession, "transitions")
    adj, deg = indexed_adjacency(with_level(internal))
    adj = scratch.write(adj, "adjacency")
    back = F.col("back").isNotNull()
    n_common = F.size("common")
    total = F.when(back, 1.0 / p).otherwise(0.0) + n_common + (F.col("deg") - n_common - back.cast("long")) / F.lit(float(q))
    steps = (
        shared_places(adj)
        .withColumn("common", F.array_remove("common", F.coalesce("back", F.lit(-1).cast("long"))))
        .join(deg.select("level", F.col("id").alias("cur"), "deg"), ["level", "cur"])
        .select("level", "prev", "cur", "common", total.alias("total"))
    )
    t = steps.join(adj.select("level", F.col("src").alias("cur"), "idx", F.col("dst").alias("next")), ["level", "cur"])
    kind = F.when(F.col("next") == F.col("prev"), "return").when(F.array_contains("common", F.col("idx")), "common").otherwise("outward")
    weight = F.when(F.col("kind") == "return", 1.0 / p).when(F.col("kind") == "common", 1.0).otherwise(1.0 / q)
    return t.withColumn("kind", kind).select("level", "prev", "cur", "next", "kind", (weight / F.col("total")).alias("prob"))


# More coins than this never come up among any number whose chances sum to 1: that is less likely than 1e-19.
MOST_HEADS = 20


def _heads(n: Column, chance: Column, draw) -> Column:
    """The numbers below ``n`` whose coin comes up, for independent coins of one ``chance``, at most ``1 / n``.

    The gaps between them are drawn, not the coins, so the work doesn't grow with ``n``.
    """

    def following(got: Column, k: Column) -> Column:
        at = F.element_at(got, -1)
        gap = F.when(chance < 1, F.floor(F.log(1 - draw(k)) / F.log1p(-chance))).otherwise(0).cast("long")
        return F.when(at < n, F.array_append(got, at + 1 + gap)).otherwise(got)

    up_to = F.aggregate(F.sequence(F.lit(0), F.lit(MOST_HEADS)), F.array(F.lit(-1).cast("long")), following)
    return F.filter(up_to, lambda at: (at >= 0) & (at < n))


def _forks(p: float, q: float, seed: int) -> Column:
    """The places of all next vertices whose coin comes up with their node2vec probability."""

    def coin(kind: str):
        return lambda k: uniform(seed, "coin", F.lit(kind), "level", "path", k)

    if p == 1.0 and q == 1.0:
        return _heads(F.col("deg"), 1 / F.col("deg"), coin("any"))
    n_common, has_back = F.size("common"), F.col("back").isNotNull()
    n_outward = F.col("deg") - n_common - has_back.cast("long")
    z = F.when(has_back, F.lit(1.0 / p)).otherwise(0.0) + n_common + n_outward / F.lit(float(q))
    taken = F.array_sort(F.when(has_back, F.array_append("common", F.col("back"))).otherwise(F.col("common")))
    # Counting up past every place that is taken gives the n-th of the places left.
    outward = F.transform(
        _heads(n_outward, 1.0 / q / z, coin("outward")),
        lambda n: F.aggregate(taken, n, lambda at, x: F.when(x <= at, at + 1).otherwise(at)),
    )
    common = F.filter("common", lambda at: coin("common")(at) < 1 / z)
    back = F.when(has_back & (coin("back")(F.lit(0)) < 1.0 / p / z), F.array("back")).otherwise(F.array().cast("array<long>"))
    return F.concat(back, common, outward)


def branching_walks(
    adj: DataFrame,
    deg: DataFrame,
    walk_length: int,
    walks_per_vertex: int,
    p: float,
    q: float,
    seed: int,
    edge_cap: int,
    scratch: Scratch,
    small: bool = False,
) -> DataFrame:
    """Forking paths: the first hop takes every edge, later hops keep each candidate by a coin.

    The coin for ``next`` succeeds with its node2vec probability, so a path
    forks or dies; at most ``edge_cap`` paths cross each edge per round,
    longest first.  Only the candidates whose coin comes up are looked up, one
    for each path on average, however many neighbours a vertex has.  Complete
    paths are returned with ``walk_no`` numbering a start's paths.
    """
    shared = None if p == q == 1.0 or walk_length < 3 else scratch.write(shared_places(adj), "shared")
    paths = deg.where(F.col("deg") > 0).select(
        "level", "region", F.col("id").alias("start"), F.array(F.col("id")).alias("path"), "deg"
    )
    for s in range(2, walk_length + 1):
        live = paths.where(F.col("deg") > 0).withColumn("cur", F.element_at("path", -1))
        if s == 2:
            places = F.sequence(F.lit(0).cast("long"), F.col("deg") - 1)
        else:
            places = _forks(p, q, seed)
            if shared is not None:
                live = live.withColumn("prev", F.element_at("path", -2)).join(shared, ["level", "prev", "cur"])
        nxt = _take(live.select("level", "region", "start", "path", "cur", F.explode(places).alias("idx")), adj, small).select(
            "level", "region", "start", F.array_append("path", F.col("next")).alias("path"), F.col("deg_dst").alias("deg")
        )
        paths = scratch.write(cap_walks_per_edge(nxt, edge_cap, seed), f"branch-{s}")
        if s > 2:
            scratch.remove(f"branch-{s - 1}")
    w = Window.partitionBy("level", "start").orderBy("path")
    return paths.withColumn("walk_no", F.row_number().over(w)).select("level", "region", "start", "walk_no", "path")
