"""Idempotent loads and upserts on plain Parquet.

A table is a folder of commits, numbered in order. A commit holds the whole table (``full``), rows
to add (``add``), or new content for some of its parts (``parts``). Spark leaves ``_SUCCESS`` when a
write is complete, and readers only see commits that have it, so a load that stops half-way shows
nothing and the next run does it again. Nothing is ever deleted. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobilake.functions.columns import null_safe_equal, row_digest
from mobilake.operators.joins import BROADCAST_MAX_ROWS, broadcast_checked, broadcast_if_small
from mobilake.session import stored

PART = "stored_part"
NO_PART = "__HIVE_DEFAULT_PARTITION__"
GROUPS = 4096  # groups of rows whose sums are compared
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class Table:
    """A Parquet table whose writes become visible as a whole.

    ``split_by`` is an SQL expression over the table's columns, such as a month. Its rows are stored
    apart by that value, and an upsert rewrites only the parts that its source has rows for. Rows
    with equal keys must lie in the same part.
    """

    def __init__(self, path: str, schema: T.StructType, split_by: str | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.split_by = split_by

    def _folders(self, spark: SparkSession, path: str) -> list[str]:
        fs, p = filesystem(spark, path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []

    def commits(self, spark: SparkSession) -> list[str]:
        """Names of the complete commits, oldest first: number, kind and, if given, a tag."""
        done = lambda name: filesystem(spark, self.path)[0].exists(filesystem(spark, f"{self.path}/{name}/_SUCCESS")[1])
        return [name for name in self._folders(spark, self.path) if name[:6].isdigit() and done(name)]

    def exists(self, spark: SparkSession) -> bool:
        return bool(self.commits(spark))

    def files(self, spark: SparkSession, parts: Collection[str] | None = None, without: str | None = None) -> list[str]:
        """The folders that hold the present rows, of all parts or only the given ones. ``without``
        leaves out rows added under tags that start with it."""
        live: dict[str, list[str]] = {}
        names = self.commits(spark)
        fulls = [i for i, name in enumerate(names) if name.split("-")[1] == "full"]
        for name in names[fulls[-1] if fulls else 0 :]:
            _, kind, *tag = name.split("-", 2)
            if without and tag and tag[0].startswith(without):
                continue
            folder = f"{self.path}/{name}"
            inside = {f.removeprefix(f"{PART}="): f"{folder}/{f}" for f in self._folders(spark, folder)} if self.split_by else {"": folder}
            for part, place in inside.items():
                live[part] = [place] if kind == "parts" else [*live.get(part, []), place]
        return [place for part, places in sorted(live.items()) if parts is None or part in parts for place in places]

    def read(self, spark: SparkSession, parts: Collection[str] | None = None, without: str | None = None) -> DataFrame:
        """The present rows. Later writes don't change what the returned DataFrame reads."""
        found = self.files(spark, parts, without)
        if not found:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*found).select(*[f.name for f in self.schema.fields])

    def since(self, spark: SparkSession, commit: str | None) -> DataFrame:
        """Present rows that commits after the named one wrote: all rows of the parts they renewed."""
        found = [f for f in self.files(spark) if f.removeprefix(f"{self.path}/").split("/")[0] > (commit or "")]
        return spark.read.schema(self.schema).parquet(*found).select(*self.schema.names) if found else spark.createDataFrame([], self.schema)

    def parts_in(self, rows: DataFrame) -> list[str] | None:
        """The parts that ``rows`` fall in; None if the table isn't split."""
        if not self.split_by:
            return None
        return [r[0] for r in rows.select(F.coalesce(F.expr(self.split_by).cast("string"), F.lit(NO_PART))).distinct().collect()]

    def _write(self, df: DataFrame | None, kind: str, settled: DataFrame | None = None) -> None:
        """Write ``df`` and the ``settled`` rows, which lie together by part already."""
        spark = (settled if df is None else df).sparkSession
        taken = [int(name[:6]) for name in self._folders(spark, self.path) if name[:6].isdigit()]
        path = f"{self.path}/{max(taken, default=0) + 1:06d}-{kind}"
        typed = lambda rows: rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if not self.split_by:
            out = typed(df if settled is None else settled if df is None else settled.unionByName(df))
            out.write.option("compression", "zstd").parquet(path)
            return
        placed = lambda rows: typed(rows).withColumn(PART, F.expr(self.split_by).cast("string"))
        # Group the rows of a part into few files; AQE splits a hot part across tasks and merges
        # small ones, so no task writes a third of the table.
        out = None if df is None else placed(df).hint("rebalance", PART)
        if settled is not None:
            out = placed(settled) if out is None else placed(settled).unionByName(out)
        before = spark.conf.get(OPEN_FILES, None)
        spark.conf.set(OPEN_FILES, "32")  # a task with few parts then writes them side by side, without sorting its rows
        try:
            out.write.option("compression", "zstd").partitionBy(PART).parquet(path)
        finally:
            spark.conf.unset(OPEN_FILES) if before is None else spark.conf.set(OPEN_FILES, before)

    def replace(self, df: DataFrame | None, parts: Collection[str] | None = None, settled: DataFrame | None = None) -> None:
        """Make ``df`` the new content of the table, or only of the parts it has rows for.

        ``settled`` rows are written too. They come straight from a table with the same parts, so each
        task has rows of few parts and they needn't be shuffled.
        """
        self._write(df, "full" if parts is None else "parts", settled)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        self._write(df, f"add-{tag}" if tag else "add")


def _key_side(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct keys of ``df`` under private names, so self-joins stay unambiguous."""
    return df.select(*[F.col(k).alias(f"__k_{k}") for k in keys]).distinct()


def _match(df: DataFrame, keyside: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    left = [df[k] for k in keys]
    right = [keyside[f"__k_{k}"] for k in keys]
    if null_safe:
        return null_safe_equal(left, right)
    cond = None
    for a, b in zip(left, right):
        cond = (a == b) if cond is None else cond & (a == b)
    return cond


def new_rows(source: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Source rows whose key does not occur in the target (first write wins)."""
    t = _key_side(target, keys)
    return source.join(t, _match(source, t, keys, null_safe), "left_anti")


def append_new_batches(table: Table, source: DataFrame, batch_col: str = "source_file", delivery: str | None = None, batch: int = 0) -> None:
    """Append every row of each batch (file) whose name the table does not hold yet.

    A corrected file re-sent under a loaded name is ignored, so reruns and restarts add nothing.
    A ``delivery`` that comes in several numbered batches, such as a stream, may spread one file
    over them: names that it loaded itself don't count, and a batch number is loaded once.
    The loaded names are few (one per file) and, once their count is checked, broadcast, so the
    new rows are filtered where they are read instead of being shuffled.
    """
    spark = source.sparkSession
    tag = f"{delivery}.{batch}" if delivery else None
    if tag and any(name.endswith(f"-add-{tag}") for name in table.commits(spark)):
        return
    loaded = broadcast_checked(_key_side(table.read(spark, without=f"{delivery}." if delivery else None), [batch_col]))
    table.append(source.join(loaded, _match(source, loaded, [batch_col], True), "left_anti"), tag)


def insert_missing(table: Table, source: DataFrame, keys: Sequence[str], null_safe: bool = True) -> None:
    """Insert source rows whose key is not in the table yet. The source is not deduplicated."""
    spark = source.sparkSession
    table.append(new_rows(source, table.read(spark), keys, null_safe))


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail like a MERGE would when two source rows share a key (NULLs equal)."""
    dup = source.groupBy(*keys).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"source holds repeated keys on {list(keys)}: {dup[0].asDict()}")


def _digests(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The key of each row as two numbers, which are narrower to shuffle than the keys."""
    return df.select(row_digest(keys).alias("key")).select("key.*")


def _with_digest(df: DataFrame, keys: Sequence[str], few: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is among the ``few`` broadcast digests."""
    marked = df.withColumn("__key", row_digest(keys))
    return marked.join(few, (marked["__key.one"] == few["one"]) & (marked["__key.two"] == few["two"]), "left_semi").select(*df.columns)


def kept_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Target rows whose key the stored ``source`` lacks.

    The target's rows stay where they are if either the source's keys or the keys that only the target
    has are few enough to broadcast. Only otherwise are they shuffled.
    """
    s, known = _key_side(source, keys), source.count()
    if known <= BROADCAST_MAX_ROWS:
        return target.join(F.broadcast(s), _match(target, s, keys, null_safe), "left_anti")
    # A target with so many more rows than the source has too many keys of its own.
    few = null_safe and target.count() - known <= BROADCAST_MAX_ROWS
    alone = broadcast_if_small(_digests(target, keys).join(_digests(source, keys), ["one", "two"], "left_anti")) if few else None
    if alone is not None:
        return _with_digest(target, keys, alone)
    return target.join(s, _match(target, s, keys, null_safe), "left_anti")


def merged_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Target rows whose key the source lacks, plus all source rows: matched rows are replaced."""
    return kept_rows(target, source, keys, null_safe).unionByName(source.select(*target.columns))


def upsert(table: Table, source: DataFrame, keys: Sequence[str], null_safe: bool = True, check_keys: bool = True,
           replaced: DataFrame | None = None) -> None:
    """Replace matched rows, insert the rest, never delete. Extra source columns are ignored.

    An upsert into an existing table stores its source first, since it is read for its parts, its keys
    and its rows. A caller that knows which source rows are ``replaced`` ones, and has stored the source, names them.
    """
    spark = source.sparkSession
    src = source.select(*[f.name for f in table.schema.fields])
    exists = table.exists(spark)
    if exists and replaced is None:
        src = stored(src, "upsert")
    if check_keys:
        assert_unique_keys(src, keys)
    if not exists:
        table.replace(src)
        return
    parts = table.parts_in(src)
    if parts != []:
        table.replace(src, parts, settled=kept_rows(table.read(spark, parts), src if replaced is None else replaced, keys, null_safe))


def changes(table: Table, source: DataFrame, keys: Sequence[str], by: str, ignore: Sequence[str], parts: Collection[str] | None = None) -> DataFrame:
    """The source rows that an upsert would put into the table, and what each of them ``change``s.

    Where the table holds a row with the same key (NULLs equal), the greater ``by`` wins, NULL lowest; on
    a tie the greater rest of the row does, except the columns in ``ignore``. ``change`` is
    ``inserted`` for a new key, ``updated`` if ``by`` rose, and ``unchanged`` if only other columns did; ``replaces``
    tells whether the table holds the key.
    The source needs unique keys and lies within ``parts``, if given. The result is stored, so it stays as it is once the table changes.
    """
    cols = table.schema.names
    rest = [c for c in cols if c not in (*keys, by, *ignore)]
    held = table.read(source.sparkSession, parts)
    met = broadcast_if_small(_digests(held, keys).join(_digests(source, keys), ["one", "two"], "left_semi"))
    held = held if met is None else _with_digest(held, keys, met)
    old = held.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.struct(by, *rest).alias("__old"))
    new = F.struct(by, *rest)
    joined = source.select(*cols).join(old, null_safe_equal([F.col(k) for k in keys], [F.col(f"__k_{k}") for k in keys]), "left")
    rose = F.struct(F.col(by)) > F.struct(F.col(f"__old.{by}"))
    change = F.when(F.col("__old").isNull(), "inserted").when(rose, "updated").otherwise("unchanged")
    return stored(joined.filter(F.col("__old").isNull() | (new > F.col("__old"))).select(*cols, change.alias("change"), F.col("__old").isNotNull().alias("replaces")), "changes")


def upsert_preserving(table: Table, source: DataFrame, key: str, preserve: Sequence[str], settled: bool = False) -> None:
    """Upsert on ``key`` where matched rows keep their ``preserve`` columns (first insert time).

    Only the parts that the source has rows for are read and written. ``settled`` tells that the source
    comes straight from a table with the same parts.
    """
    spark = source.sparkSession
    cols = [f.name for f in table.schema.fields]
    src = source.select(*cols)
    if not table.exists(spark):
        table.replace(*((None, None, src) if settled else (src,)))
        return
    parts = table.parts_in(src)
    if parts == []:
        return
    held = table.read(spark, parts)
    first = held.select(F.col(key).alias("__key"), F.struct(*preserve).alias("__first"))
    matched = stored(first.join(src.select(F.col(key).alias("__key")), "__key", "left_semi"), "matched")
    old = F.broadcast(matched) if matched.count() <= BROADCAST_MAX_ROWS else matched
    kept = lambda c: F.coalesce(F.col(f"__first.{c}"), F.col(c)).alias(c) if c in preserve else F.col(c)
    new = src.join(old, src[key] == old["__key"], "left").select(*[kept(c) for c in cols])
    rest = kept_rows(held, matched.select(F.col("__key").alias(key)), [key])
    if settled and old is not matched:
        table.replace(None, parts, settled=rest.unionByName(new))
    else:
        table.replace(new, parts, settled=rest)


def replace_run(table: Table, rows: DataFrame, run_id: str, layer: str) -> None:
    """Append a run's rows after dropping any earlier rows of the same run and layer."""
    spark = rows.sparkSession
    current = table.read(spark)
    kept = current.filter(~((F.col("run_id") == run_id) & (F.col("layer") == layer)))
    table.replace(kept.unionByName(rows.select(*current.columns)))


def _sums(digest: str) -> list[Column]:
    """Sums over many rows' digests that only equal sets of rows share, whatever their order.

    Each 64-bit hash is summed in halves, so no sum overflows.
    """
    halves = [half for h in ("one", "two") for half in (F.shiftrightunsigned(F.col(f"{digest}.{h}"), 32), F.col(f"{digest}.{h}").bitwiseAND(0xFFFFFFFF))]
    return [F.sum(half) for half in halves]


def merge_metrics(before: DataFrame, after: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Rows an upsert inserted, updated, deleted or left unchanged, matching on ``keys``.

    Rows compare null-safely on every column except ``ignore`` (audit times), by their digests. They are
    dealt into groups by key, and only rows of groups that differ in sum are matched one by one.
    """
    compare = [c for c in before.columns if c not in ignore]
    side = lambda df, name: df.select(row_digest(keys).alias("key"), row_digest(compare).alias("row")).select(
        "key.*", F.col("row.one").alias(name), "row", F.pmod("key.one", F.lit(GROUPS)).alias("group"))
    b, a = side(before, "b"), side(after, "a")
    sums = lambda df: df.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), F.array(*_sums("row")).alias("sums"))
    groups = stored(sums(b).withColumn("old", F.lit(True)).unionByName(sums(a).withColumn("old", F.lit(False))), "groups")
    same = groups.groupBy("group", "rows", "sums").count().filter("count = 2")
    differ = F.broadcast(groups.join(same, "group", "left_anti").select("group").distinct())
    j = b.join(differ, "group", "left_semi").select("one", "two", "b").join(a.join(differ, "group", "left_semi").select("one", "two", "a"), ["one", "two"], "full_outer")
    counts = j.agg(
        F.count_if(F.col("b").isNull()).alias("inserted"),
        F.count_if(F.col("b") != F.col("a")).alias("updated"),
        F.count_if(F.col("a").isNull()).alias("deleted"),
        F.count_if(F.col("b") == F.col("a")).alias("unchanged"),
    )
    alike = same.agg(*[F.lit(0).cast("bigint").alias(c) for c in ("inserted", "updated", "deleted")], F.coalesce(F.sum("rows"), F.lit(0)).alias("unchanged"))
    return counts.unionByName(alike).agg(*[F.sum(c).alias(c) for c in counts.columns])


def compare_tables(a: DataFrame, b: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows of each side and whether the two are equal as multisets, without shuffling their rows.

    Rows are dealt into groups by the digest of every column but ``ignore`` (NULLs equal). The tables are
    equal if each group has as many rows on both sides and the same sums of their digests.
    """
    cols = [c for c in a.columns if c not in ignore]
    side = lambda df: df.select(row_digest(cols).alias("row")).groupBy(F.pmod("row.one", F.lit(GROUPS)).alias("group")).agg(
        F.count(F.lit(1)).alias("rows"), F.array(*_sums("row")).alias("sums"))
    both = side(a).withColumn("a", F.lit(True)).unionByName(side(b).withColumn("a", F.lit(False)))
    g = both.groupBy("group").agg(
        F.sum(F.when(F.col("a"), F.col("rows")).otherwise(0)).alias("na"), F.sum(F.when(F.col("a"), 0).otherwise(F.col("rows"))).alias("nb"),
        F.min("sums").alias("least"), F.max("sums").alias("most"))
    return g.agg(
        F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("rows_a"),
        F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("rows_b"),
        (F.count_if((F.col("na") != F.col("nb")) | (F.col("least") != F.col("most"))) == 0).alias("equal"),
    )
