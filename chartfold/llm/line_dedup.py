"""Near-duplicate lines across all documents, by MinHash over character shingles.

Equal lines are counted first. Each different line gets MinHash band keys from
the shingles at all of its characters. Lines that meet in a band are compared on
all their character shingles, first with the band's most frequent line and then,
where that does not connect them, with each other. Before any text is looked up,
short bit sums of the shingles rule out pairs that differ in too many. Confirmed
links are followed to components, and the first line of each component stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartfold.llm.set_join import SUM_WORDS, unconnected_pairs
from chartfold.llm.set_join import may_be_alike as _may_be_alike
from chartfold.operators.graph import components_of_edges
from chartfold.operators.storage import materialize

#: Bands and the minimums that make up each key.
BANDS = 8
ROWS = 3

#: Characters of a shingle in signatures and in comparisons. Long lines of one language share many short shingles.
SIGNED_CHARS = 8
COMPARED_CHARS = 5

#: Shingles from which on a sample of them signs a line.
SIGNED = 64

#: Lines of a band up to which all its pairs are compared; in larger ones, those that share rare shingles.
PAIRED = 4096

#: Rows of two longs up to which a table is sent to all tasks; larger ones are joined by a shuffle.
SENT_ROWS = 1_000_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _let(value: Column, then) -> Column:
    """``then`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _band_keys(line: Column, percent: int) -> Column:
    """MinHash keys of a line, ``BANDS`` for each of its sampling rates.

    Of the shingles of a longer line only those whose hash ends in zero bits are
    signed. The number of bits follows the number of shingles, and a line near
    the next lower rate is signed at both. Lines whose sets are so different in
    size that they share no rate are not alike.
    """
    turns = [F.xxhash64(F.lit(i)) for i in range(BANDS * ROWS)]
    least = lambda signs, turn: F.array_min(F.transform(signs, lambda h: h.bitwiseXOR(turn)))
    key = lambda signs, mask, b: F.xxhash64(F.lit(b), mask, *[least(signs, t) for t in turns[b * ROWS : (b + 1) * ROWS]])
    # 0 below SIGNED shingles, 3 below 4 * SIGNED, 15 below 16 * SIGNED, and so on
    mask = lambda n: F.pow(4, F.greatest(F.lit(0), F.floor(F.log2(n / SIGNED) / 2) + 1)).cast("bigint") - 1
    signs = lambda all_, m: F.filter(all_, lambda h: h.bitwiseAND(m) == 0)
    keys = lambda all_, m: _let(signs(all_, m), lambda some: F.array(*[key(some, m, b) for b in range(BANDS)]))
    masks = lambda n: F.array_distinct(F.array(mask(n), mask(n * percent / 100)))
    hashes = F.array_distinct(F.transform(_every_shingle(line, SIGNED_CHARS), lambda s: F.xxhash64(s)))
    return _let(hashes, lambda all_: F.flatten(F.transform(masks(F.size(all_)), lambda m: keys(all_, m))))


def _every_shingle(line: Column, chars: int) -> Column:
    """The character shingles from all positions; a shorter line is one."""
    every = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{chars}}}))"), F.lit(1))
    return F.when(F.char_length(line) < chars, F.array(line)).otherwise(every)


def _shingles(line: Column) -> Column:
    """All distinct character shingles."""
    return F.array_distinct(_every_shingle(line, COMPARED_CHARS))


def _alike(one: Column, other: Column, percent: int) -> Column:
    """Whether the shingles that both lines have are ``percent`` per cent of all; each line is cut up once."""
    enough = lambda n, common: common * 100 >= (n - common) * percent
    both = lambda x, y: _let(F.size(F.array_intersect(x, y)), lambda common: enough(F.size(x) + F.size(y), common))
    return _let(_shingles(one), lambda x: _let(_shingles(other), lambda y: both(x, y)))


def _sent_if_small(table: DataFrame) -> DataFrame:
    """Mark a written table of a few longs per row for broadcasting, if it is small."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def drop_repeated_lines(docs: DataFrame, id_: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """The documents with only the first of every group of like lines left in their texts.

    All columns stay, and ``n_lines`` and ``n_kept`` are appended. Lines are alike
    if their sets of character shingles share ``percent`` per cent of their
    union; groups follow such links. The first line is the one in the document
    with the smallest id, and there the topmost. Empty lines and those of white
    space stay where they are. Null and empty texts stay as they are, and a text
    may end up empty. ``id_`` must tell the rows apart. Texts of rows with a null
    id are left as they are.

    Signatures can miss a pair: about one in twenty at the threshold, where
    single characters all over the line differ, and far fewer of more similar
    ones.
    """
    texts = docs.where(F.col(id_).isNotNull()).select(F.col(id_).alias("id"), F.col(text).alias("text"))
    lines = texts.select("id", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    filled = lines.where(F.col("line").rlike(r"\S"))
    signed = filled.select("id", "at", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), _band_keys(F.col("line"), percent).alias("bands"))
    first = F.min(F.struct("id", "at", "bands")).alias("first")
    different = materialize(signed.groupBy("a", "b").agg(first, F.count("*").alias("n")).select("first.*", "n"))

    removed = _later_alike(different, filled, percent)
    kept = different.select("id", "at").join(removed, ["id", "at"], "left_anti").groupBy("id").agg(F.collect_list("at").alias("kept"))
    # the caller's columns travel as one, so that none can clash with those made here
    whole = docs.drop("n_lines", "n_kept")
    packed = whole.select(F.struct(*[F.col(f"`{c}`") for c in whole.columns]).alias("doc"), F.col(id_).alias("id"), _lines(F.col(text)).alias("lines"))
    joined = packed.join(kept, "id", "left")
    blank = F.filter(_places("lines"), lambda i: ~F.get("lines", i).rlike(r"\S"))
    stay = F.when(F.col("id").isNull(), _places("lines")).otherwise(F.array_sort(F.concat(blank, F.coalesce("kept", F.array().cast("array<int>")))))
    rebuilt = joined.withColumn("stay", F.when(F.col("lines").isNotNull(), stay))
    new = F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n")
    columns = [new.alias(c) if c == text else F.col("doc")[c].alias(c) for c in whole.columns]
    count = lambda c: F.coalesce(F.greatest(F.size(c), F.lit(0)), F.lit(0)).cast("bigint")
    return rebuilt.select(*columns, count("lines").alias("n_lines"), count("stay").alias("n_kept"))


def _places(lines: str) -> Column:
    return F.sequence(F.lit(0), F.size(lines) - 1)


def _later_alike(different: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """``id, at`` of the lines that an earlier one of their component stands for.

    Comparing each line with the most frequent one of its bands links most of
    what is alike. Then the lines of a band that are still in different
    components are compared with each other.
    """
    banded = different.select(F.struct("id", "at").alias("line"), "n", F.explode("bands").alias("band"))
    shared = materialize(banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"))
    met = materialize(banded.join(_sent_if_small(shared), "band"))
    sums = _shingle_sums(met.select("line.*"), lines)
    most = F.max(F.struct("n", (-F.col("line.id")).alias("id"), (-F.col("line.at")).alias("at"))).alias("most")
    head = F.struct((-F.col("most.id")).alias("id"), (-F.col("most.at")).alias("at")).alias("head")
    rows = met.join(met.groupBy("band").agg(most).select("band", head), "band")
    links = _alike_pairs(rows.where("line != head").select(F.col("line").alias("src"), F.col("head").alias("dst")), lines, sums, percent)

    found = components_of_edges(links).select(F.col("id").alias("line"), "component")
    rows = rows.where("members > 2").join(found, "line", "left").withColumn("component", F.coalesce("component", "line"))
    rows = materialize(rows.select("band", "members", "line", "head", "component"))
    mixed = rows.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    rows = materialize(rows.join(mixed.select("band"), "band", "left_semi"))
    small = rows.where((F.col("members") <= PAIRED) & (F.col("line") != F.col("head"))).join(sums, "line")
    small = materialize(small.select("band", "line", "component", "sum"))
    other = small.select("band", F.col("line").alias("dst"), F.col("component").alias("other"), F.col("sum").alias("other sum"))
    apart = (F.col("line") > F.col("dst")) & (F.col("component") != F.col("other"))
    near = apart & _may_be_alike(F.col("sum"), F.col("other sum"), percent)
    pairs = small.join(other, (small["band"] == other["band"]) & near).select(F.col("line").alias("src"), "dst")
    large = rows.where(F.col("members") > PAIRED).select("line", "component").distinct()
    if not large.isEmpty():
        texts = _texts_of(large.select("line.*"), lines)
        hashes = F.transform(_shingles(F.col("text")), lambda s: F.xxhash64(s))
        sets = large.join(texts, "line").select(F.col("line").alias("id"), "component", hashes.alias("elements"))
        pairs = pairs.unionByName(unconnected_pairs(sets, sums.withColumnRenamed("line", "id"), percent))
    links = links.unionByName(_alike_pairs(pairs, lines, sums, percent))
    return components_of_edges(links).where("id != component").select("id.*")


def _shingle_sums(named: DataFrame, lines: DataFrame) -> DataFrame:
    """``line, sum`` of the lines that ``named`` gives by ``id, at``: how many shingles a line has, and their bit sum.

    Each shingle flips one bit. Where the bits of two lines differ, so do their
    shingles; each difference stands for at least one shingle that only one has.
    """
    found = lines.join(_sent_if_small(materialize(named.distinct())), ["id", "at"])
    # repeated rows are numbered and summed up one by one, as their bits would cancel out
    numbered = found.withColumn("row", F.monotonically_increasing_id())
    cut = numbered.select("id", "at", "row", F.explode(_shingles(F.col("line"))).alias("shingle"))
    hashed = cut.select("id", "at", "row", F.xxhash64("shingle").alias("hash"))
    bit, word = F.expr("shiftleft(1L, cast(hash & 63 as int))"), F.expr(f"pmod(shiftright(hash, 6), {SUM_WORDS})")
    flipped = hashed.select("id", "at", "row", bit.alias("bit"), word.alias("word"))
    sums = [F.bit_xor(F.when(F.col("word") == w, F.col("bit")).otherwise(F.lit(0).cast("bigint"))).alias(f"w{w}") for w in range(SUM_WORDS)]
    summed = flipped.groupBy("id", "at", "row").agg(F.count("*").alias("n"), *sums).drop("row").distinct()
    return materialize(summed.select(F.struct("id", "at").alias("line"), F.struct("n", *[f"w{w}" for w in range(SUM_WORDS)]).alias("sum")))


def _texts_of(named: DataFrame, lines: DataFrame) -> DataFrame:
    """``line, text`` of the lines that ``named`` gives by ``id, at``."""
    found = lines.join(_sent_if_small(materialize(named.distinct())), ["id", "at"])
    return materialize(found.select(F.struct("id", "at").alias("line"), F.col("line").alias("text")))


def _alike_pairs(pairs: DataFrame, lines: DataFrame, sums: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs ``src, dst`` whose texts are alike."""
    near = pairs.distinct().join(sums.toDF("src", "one"), "src").join(sums.toDF("dst", "other"), "dst")
    pairs = materialize(near.where(_may_be_alike(F.col("one"), F.col("other"), percent)).select("src", "dst").distinct())
    texts = _texts_of(pairs.select("src.*").union(pairs.select("dst.*")), lines)
    both = pairs.join(texts.toDF("src", "one"), "src").join(texts.toDF("dst", "other"), "dst")
    return materialize(both.where(_alike(F.col("one"), F.col("other"), percent)).select("src", "dst"))
