"""Mix the sources of a corpus to target weights by taking each document a whole number of times.

A source's target divided by its size says how often each of its documents
should be taken on average, say 1.3 times. Every document is taken once, and
pivotal rounding settles the 0.3: two documents of similar size meet, one hands
over as much of its fraction as makes either of them whole, and the other
carries the rest to the next meeting. So each document keeps its chance, while
the words taken stay near the target. Meetings happen in small blocks; what a
block has left joins the next level of a reduction tree until each source has
one fraction left.

That keeps the number of copies even. Documents differ in length, though, so a
source may still miss its target by some long ones. A last step takes a few
documents once more or once less, long ones first, until no change brings the
words closer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from beatwise.session import checkpoint_dir

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own size.
MOST_COPIES = 3
#: Documents that meet in one block on average.
BLOCK = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from the documents' (source, size).

    Targets share the total by weight; what a source cannot give, because its
    target would pass MOST_COPIES times its size, the others share by weight.
    The sources are few next to the documents, and only their sums are ordered.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limited = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    limited = limited.withColumn("most", MOST_COPIES * F.col("source_size")).withColumn("level", F.col("most") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    shared = limited.select(
        "*", F.sum("source_size").over(everything).alias("total"), F.sum("weight").over(everything).alias("weights"),
        F.coalesce(F.sum("most").over(before), F.lit(0)).alias("given"), F.coalesce(F.sum("weight").over(before), F.lit(0)).alias("gone"))
    # If the sources that run out first give all they have, the rest share this much per unit of weight.
    shared = shared.withColumn("share", (F.col("total") - F.col("given")) / (F.col("weights") - F.col("gone")))
    enough = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "share"))).over(everything)["share"]
    return shared.withColumn("enough", enough).select(
        "source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.col("enough")).alias("target"))


#: Meetings within a block, in the order of size. `held` carries a fraction on; `done` lists what is settled.
MEETINGS = """
aggregate(
  slice(units, 2, size(units)),
  named_struct('held', units[0], 'done', array_remove(array(units[0]), units[0])),
  (state, unit) -> transform(array(struct(
      state.held.part + unit.part as both,
      (pmod(xxhash64(state.held.id, state.held.nth, unit.id, unit.nth, {level}), 9007199254740992L) + 0.5D) / 9007199254740992D as draw)),
    m -> CASE
      WHEN m.both < 1 AND m.draw * m.both < unit.part THEN named_struct(
        'held', named_struct('size', unit.size, 'id', unit.id, 'nth', unit.nth, 'part', m.both),
        'done', array_append(state.done, named_struct('size', state.held.size, 'id', state.held.id, 'nth', state.held.nth, 'part', 0D)))
      WHEN m.both < 1 THEN named_struct(
        'held', named_struct('size', state.held.size, 'id', state.held.id, 'nth', state.held.nth, 'part', m.both),
        'done', array_append(state.done, named_struct('size', unit.size, 'id', unit.id, 'nth', unit.nth, 'part', 0D)))
      WHEN m.draw * (2 - m.both) < 1 - unit.part THEN named_struct(
        'held', named_struct('size', unit.size, 'id', unit.id, 'nth', unit.nth, 'part', m.both - 1),
        'done', array_append(state.done, named_struct('size', state.held.size, 'id', state.held.id, 'nth', state.held.nth, 'part', 1D)))
      ELSE named_struct(
        'held', named_struct('size', state.held.size, 'id', state.held.id, 'nth', state.held.nth, 'part', m.both - 1),
        'done', array_append(state.done, named_struct('size', unit.size, 'id', unit.id, 'nth', unit.nth, 'part', 1D)))
    END)[0])
"""


def round_fractions(units: DataFrame) -> DataFrame:
    """(source, id, nth, extra): 0 or 1 for each unit (source, id, nth, size, part) with a part between 0 and 1."""
    level, settled = 0, []
    while True:
        # Similar sizes meet first; later levels join what is left of all sizes.
        kind = F.floor(F.log2(F.greatest("size", F.lit(1))) * 8) if level == 0 else F.lit(0)
        units = units.withColumn("kind", kind.cast("int"))
        counts = units.groupBy("source", "kind").agg(F.count(F.lit(1)).alias("n"))
        if level and counts.filter("n > 1").isEmpty():
            break
        counts = counts.withColumnsRenamed({"source": "_source", "kind": "_kind"})
        same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("kind") == F.col("_kind"))
        block = F.pmod(F.xxhash64("id", "nth", F.lit(level)), F.ceil(F.col("n") / BLOCK))
        met = (
            units.join(counts, same).withColumn("block", block).groupBy("source", "kind", "block")
            .agg(F.array_sort(F.collect_list(F.struct("size", "id", "nth", "part"))).alias("units"))
            .select("source", F.expr(MEETINGS.format(level=level)).alias("met")).checkpoint()
        )
        settled.append(met.select("source", F.explode("met.done").alias("u")).select("source", "u.id", "u.nth", F.col("u.part").cast("int").alias("extra")))
        units = met.select("source", "met.held.*")
        level += 1
    draw = F.pmod(F.xxhash64("id", "nth", F.lit("last")), F.lit(1 << 53)) / float(1 << 53)
    result = units.select("source", "id", "nth", (draw < F.col("part")).cast("int").alias("extra"))
    for part in settled:
        result = result.unionAll(part)
    return result


#: Documents of one length class that may still be taken once more, or once less.
OFFERS = 8
#: Changes to a source's copies, from the longest document to the shortest: each is made if it brings the words nearer to the target.
#: The inner sort orders documents of one length, so that the same ones are changed however the rows arrive.
CHANGES = """
aggregate(
  array_sort(array_sort(options), (a, b) -> CAST(sign(if(abs(a.words) <> abs(b.words), abs(b.words) - abs(a.words), a.words - b.words)) AS INT)),
  named_struct('missing', missing, 'made', filter(options, o -> false)),
  (state, o) -> if(abs(state.missing - o.words) < abs(state.missing),
                   named_struct('missing', state.missing - o.words, 'made', array_append(state.made, o)), state),
  state -> state.made)
"""


def closing_changes(planned: DataFrame) -> DataFrame:
    """(source, id, nth, change): documents to take once more (1) or once less (-1) to come nearer to each source's target.

    Up to OFFERS documents of each length class and direction are on offer, so
    a source has some thousand options at most, whatever its size.
    """
    change = F.when(F.col("copies") > F.floor("rate"), -1).otherwise(1)
    option = F.struct(F.xxhash64("id", "nth").alias("draw"), "id", "nth", (F.col("size") * F.col("change")).alias("words"), "change")
    offers = (
        planned.filter("rate > floor(rate)").withColumn("change", change)
        .groupBy("source", "change", F.floor(F.log2("size") * 8).alias("kind"), F.pmod(F.xxhash64("nth", "id"), F.lit(OFFERS)).alias("offer"))
        .agg(F.min(option).alias("option"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    )
    by_source = offers.groupBy("source").agg(
        F.collect_list("option").alias("options"), (F.first("target") - F.sum("taken")).alias("missing"))
    return by_source.select("source", F.explode(F.expr(CHANGES)).alias("o")).select("source", "o.id", "o.nth", "o.change")


def _with_unit(units: DataFrame, found: DataFrame) -> DataFrame:
    """`units` with what was found for some of them; a null source or id is a value like any other."""
    key = F.struct("source", "id", "nth")
    found = found.select(key.alias("_found"), found.columns[-1])
    return units.withColumn("_unit", key).join(found, F.col("_unit").eqNullSafe(F.col("_found")), "left").drop("_unit", "_found")


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken, and source, nth, copies.

    `size` counts words, `target` is what the document's source should give,
    `taken` is the document's size times the `copies` (0 to 3) that the mix
    takes. The same rows always give the same mix. Repeated rows are told apart
    by `nth`; a null source is a source of its own, and documents without words
    are never taken. An empty table gives an empty plan.
    """
    checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sizes, weights).withColumnRenamed("source", "_source")
    units = (
        sizes.groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("_rows"))
        .select("source", F.col("doc_id").alias("id"), "size", F.explode(F.sequence(F.lit(1), F.col("_rows"))).alias("nth"))
        .join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("rate", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    )
    whole = F.floor("rate").cast("int")
    extra = round_fractions(
        units.select("source", "id", "nth", "size", (F.col("rate") - whole).alias("part")).filter("part > 0"))
    planned = _with_unit(units, extra).withColumn("copies", whole + F.coalesce("extra", F.lit(0))).drop("extra").checkpoint()
    return (
        _with_unit(planned, closing_changes(planned)).withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0)))
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "nth", "copies")
    )


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: each document as many times as the plan takes it, all columns kept."""
    key = ["source", "doc_id", "size"]
    sized = docs.select(F.struct("source", "doc_id", word_count(F.col("text")).alias("size")).alias("_unit"), F.struct("*").alias("_row"))
    plan = mixing_plan(docs, weights).groupBy(F.struct(*key).alias("_key")).agg(
        F.collect_list(F.struct("nth", "copies")).alias("_takes"))
    taken = sized.join(plan, F.col("_unit").eqNullSafe(F.col("_key")))
    nth = F.row_number().over(Window.partitionBy("_unit").orderBy(F.xxhash64("_row")))
    repeated = taken.filter("size(_takes) > 1").withColumn("_nth", nth)
    rows = taken.filter("size(_takes) = 1").withColumn("_nth", F.lit(1)).unionAll(repeated)
    copies = F.expr("filter(_takes, t -> t.nth = _nth)[0].copies")
    return rows.withColumn("_copies", copies).filter("_copies > 0").select(F.explode(F.array_repeat("_row", F.col("_copies"))).alias("_row")).select("_row.*")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix of all sources takes each document."""
    return mixing_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
