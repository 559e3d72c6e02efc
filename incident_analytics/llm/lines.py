"""Lines that occur in other documents, exactly or with a few words changed.

An edit replaces, adds or removes one word, and how many are allowed grows with a line's length. Case, punctuation
and white space do not count. For the comparison every word becomes one character, so that the edit distance of two
such codes is that of the lines in words. Lines are compared in bands of length. In a band that allows ``edits``
edits, a line has ``edits + 1`` segments of fixed length, the first half placed from its start and the others from its
end. Of two lines within ``edits`` edits, one keeps a segment unchanged that has ``i`` edits before it and ``edits - i``
after it at most, if it is segment ``i``; so the other line holds it within ``i`` words of its place from the start, and
within ``edits - i`` from the end. Every distinct line is indexed by its segments and probes the index at these
places. Lines that meet at a segment are first compared with two of them, which joins large groups of copies; only those not
joined by then are compared with each other, by a sketch of their words before the words themselves. Pairs are verified by
edit distance in a band of ``2 * edits + 1`` diagonals. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics.llm.storage import remove, saved
from incident_analytics.operators.components import connected_components

#: The words that may differ, from each number of words on; of two lines the shorter one decides. Shorter lines
#: repeat only when they are equal.
EDITS = {6: 1, 12: 2, 20: 3, 32: 4}
#: Scripts written without spaces between words: each of their characters counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def words(line: Column) -> Column:
    """The words that are compared: runs of letters and digits, in lower case."""
    # Such scripts take three bytes a character, so most lines need no search for them.
    spaced = F.when(F.octet_length(line) > 2 * F.length(line), F.regexp_replace(line, UNSPACED, " $1 ")).otherwise(line)
    return F.filter(F.split(F.lower(spaced), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def coded(words: Column) -> Column:
    """Two bytes for each word, the same for equal words: a UTF-16 text with one character for each.

    Two words share a character once in 50,000 times; then one word more may differ.
    """
    def code(word: Column) -> Column:  # from U+1000 on, below the surrogates
        return F.hex(F.pmod(F.xxhash64(word), F.lit(50_000)) + 0x1000)

    return F.unhex(F.array_join(F.transform(words, code), ""))


def length_bands(edits: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """Each band's first length, the next one's, its edits and its segments' length."""
    longest = max(edits)
    # The shortest line of a band limits its segments, so long lines have bands of their own.
    starts = sorted({*edits, 2 * longest, 4 * longest})
    ends = [*starts[1:], 2**31 - 1 - max(edits.values())]
    found = [(start, end, edits[max(x for x in edits if x <= start)]) for start, end in zip(starts, ends)]
    return [(start, end, n, start // (n + 1)) for start, end, n in found]


def _keys(lines: DataFrame, edits: dict[int, int]) -> DataFrame:
    """A row ``key, node, edits`` for each place of a line where a similar line's segment can be.

    ``edits`` is negative where it is no segment of the line itself, so where the line only probes the index.
    """
    bands = []
    for start, end, n, size in length_bands(edits):
        places = []
        for i in range(n + 1):
            # Counted from 1, or from the end if negative.
            at, shift = (i * size + 1, i) if 2 * i <= n else (-(n - i + 1) * size, n - i)
            places += [f"struct({i} AS i, {at + k} AS at, {k == 0} AS own)".lower() for k in range(-shift, shift + 1)]
        # A line can also be similar to one of the band below.
        bands.append(f"struct({start} AS start, {end} AS end, {n} AS edits, {size} AS size, array({', '.join(places)}) AS places)")
    near = F.filter(F.expr(f"array({', '.join(bands)})"), lambda b: (b["start"] <= F.col("length")) & (F.col("length") < b["end"] + b["edits"]))
    placed = lines.select("node", "length", F.decode("code", "UTF-16BE").alias("code"), F.explode(near).alias("band")).select(
        "node", "length", "code", "band.start", "band.end", "band.edits", "band.size", F.explode("band.places").alias("place")
    )
    own = F.col("place.own") & (F.col("length") < F.col("end"))
    return placed.select(
        F.xxhash64("start", "place.i", F.substring("code", F.col("place.at"), F.col("size"))).alias("key"),
        "node", F.when(own, F.col("edits")).otherwise(-F.col("edits")).cast("tinyint").alias("edits"),
    )


def _sketches(code: Column) -> list[Column]:
    """128 bits: whether the words that share a bit are odd in number.

    Each word added or removed turns one bit, so lines within ``edits`` edits differ in ``2 * edits`` bits at most.
    """
    bits = F.transform(F.split(F.decode(code, "UTF-16BE"), ""), lambda word: F.ascii(word) % 128)

    def half(at: int) -> Column:
        ones = F.transform(F.filter(bits, lambda bit: F.floor(bit / 64) == at), lambda bit: F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 64))
        return F.aggregate(ones, F.lit(0).cast("bigint"), lambda x, one: x.bitwiseXOR(one))

    return [half(0).alias("sketch0"), half(1).alias("sketch1")]


def _similar(a: str, b: str, edits: Column) -> Column:
    """Whether two codes are within ``edits`` edits; only a band of ``2 * edits + 1`` diagonals is computed."""
    return F.call_function("levenshtein", *[F.decode(c, "UTF-16BE") for c in (a, b)], edits.cast("int")) >= 0


def similar_lines(lines: DataFrame, edits: dict[int, int]) -> DataFrame:
    """Links ``a, b`` that join all lines which differ in few words, directly or through other lines.

    ``lines`` has ``node, length, code``: a row for each distinct line, its number of words and their :func:`coded` text.
    ``edits`` gives the words that may differ from each number of words on. Lines with fewer words have no links.
    """
    long = lines.where(F.col("length") >= min(edits))
    # Spread once, for the groups and for the join with them.
    keys = _keys(long, edits).repartition("key")
    # Two of a segment's own lines, in an order that differs from segment to segment, so that a line meets many others.
    shuffled = F.when(F.col("edits") > 0, F.col("node").bitwiseXOR(F.col("key")))
    chosen = keys.groupBy("key").agg(F.min(shuffled).alias("first"), F.max(shuffled).alias("last")).select(
        "key", *[F.col(c).bitwiseXOR(F.col("key")).alias(c) for c in ("first", "last")]
    )
    met = saved(keys.join(chosen, "key").where("node != first OR first != last"), "line-segments")
    nodes = met.select("node").unionByName(met.select(F.col("first").alias("node"))).distinct()
    # Few lines meet others, so only their words are sent on.
    codes = saved(long.join(nodes, "node", "left_semi").select("node", "code"), "line-codes")

    pairs = met.select("node", F.explode(F.array("first", "last")).alias("other"), F.abs("edits").alias("edits")).where("node != other")
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"), "edits").distinct()
    both = pairs.join(codes.toDF("a", "code_a"), "a").join(codes.toDF("b", "code_b"), "b")
    near = saved(both.where(_similar("code_a", "code_b", F.col("edits"))).select("a", "b"), "line-links")

    # What is left: lines at one segment that are not joined yet.
    joined = met.where("first != last").join(connected_components(near), "node", "left").withColumn("group", F.coalesce("component", "node"))
    apart = joined.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most").select("key")
    left = joined.join(apart, "key", "left_semi").select("key", "node", "edits", "group")
    left = saved(left.join(codes.select("node", "code", *_sketches(F.col("code"))), "node"), "line-segments")
    others = left.select("key", *[F.col(c).alias(f"other_{c}") for c in ("node", "group", "code", "sketch0", "sketch1")])
    turned = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in ("sketch0", "sketch1"))
    # The sketches rule out nearly all pairs, and no pair is written before it is verified.
    rest = left.where("edits > 0").join(others, "key").where(
        (F.col("group") != F.col("other_group")) & (turned <= 2 * F.col("edits")) & _similar("code", "other_code", F.col("edits"))
    )
    return near.unionByName(rest.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct())


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: dict[int, int] | None = None) -> DataFrame:
    """``<id_col>, text_key, n_lines, repeats`` for every distinct row.

    ``repeats`` holds the positions of lines that repeat an earlier one, which is one in a document
    of smaller id or further up. Lines repeat each other if few words differ, by default as many as :data:`EDITS` says, and a
    chain of such lines makes a class; its first line is no repeat. Lines with fewer words than these must be equal character by
    character, as signs can carry their meaning. Lines of white space are not counted. ``text_key`` is a hash of
    id and text. A NULL text has no lines; a NULL id comes first. Rows equal in id and text give one row.
    """
    edits = edits or EDITS
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_key(id_col, text_col).alias("text_key"))
    lines = rows.select("id", "text_key", F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(
        F.btrim("line", F.lit(" \t\v\f\r")) != ""
    )

    def of(words: Column) -> Column:
        long = F.size(words) >= min(edits)
        return F.struct(
            F.when(long, F.xxhash64(words)).otherwise(F.xxhash64("line")).alias("node"),
            F.size(words).alias("length"), F.when(long, coded(words)).alias("code"),
        )

    # The transform binds the words, so that each line is split once.
    coded_lines = saved(lines.select("id", "text_key", "pos", F.transform(F.array(words(F.col("line"))), of)[0].alias("of")).select("id", "text_key", "pos", "of.*"), "lines")
    distinct = saved(coded_lines.where("code IS NOT NULL").groupBy("node").agg(F.first("length").alias("length"), F.first("code").alias("code")), "distinct-lines")
    # The words take most of the space, so each copy of them goes as soon as it has served.
    lines = saved(coded_lines.select("id", "text_key", "pos", "node"), "line-places")
    remove(coded_lines)
    groups = connected_components(similar_lines(distinct, edits))
    remove(distinct)
    placed = lines.select("id", "text_key", "pos", "node").distinct()
    placed = placed.join(groups, "node", "left").select("id", "text_key", "pos", F.coalesce("component", "node").alias("class"))
    firsts = placed.groupBy("class").agg(F.min(F.struct("id", "pos")).alias("first"))
    marked = placed.join(firsts, "class").groupBy("text_key").agg(
        F.count("*").alias("n_lines"),
        F.sort_array(F.collect_list(F.when(~F.struct("id", "pos").eqNullSafe(F.col("first")), F.col("pos")))).alias("repeats"),
    )
    return rows.select("id", "text_key").distinct().join(marked, "text_key", "left").select(
        F.col("id").alias(id_col), "text_key", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats"),
    )


def text_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(*[x for c in (id_col, text_col) for x in (F.col(c).isNull(), F.col(c))])


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars", edits: dict[int, int] | None = None
) -> DataFrame:
    """All rows, without the lines that repeat an earlier one; other columns as given.

    A document of repeats alone keeps an empty text. ``length_col``, where the table has it, is set to the
    new text's length.
    """
    found = repeated_lines(docs, id_col, text_col, edits).where(F.size("repeats") > 0)
    found = found.select(F.col("text_key").alias("__key"), F.col("repeats").alias("__drop"))
    joined = docs.withColumn("__key", text_key(id_col, text_col)).join(found, "__key", "left")
    left = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, pos: ~F.array_contains("__drop", pos)), "\n")
    text = F.when(F.col("__drop").isNull(), F.col(text_col)).otherwise(left)
    out = {c: F.col(c) for c in docs.columns} | {text_col: text}
    if length_col in docs.columns:
        out[length_col] = F.when(F.col("__drop").isNull(), F.col(length_col)).otherwise(F.length(text)).cast(dict(docs.dtypes)[length_col])
    return joined.select(*[c.alias(n) for n, c in out.items()])
