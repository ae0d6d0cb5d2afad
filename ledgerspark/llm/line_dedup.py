"""Find lines that repeat, or nearly repeat, a line elsewhere in the corpus.

Equal lines are found by a 128-bit hash. Lines of 40 characters or more may also
differ by a few single-character edits: one for each 50 characters, at least one
and at most ``MOST_EDITS``, counted on the shorter line.

These are found by a segment join. A line is split into one segment more than the
edits allowed, so one segment occurs unchanged in any line that near, and with no
more edits before it than there are segments. That bounds the places at which a
line of another length can hold it. Each line gives the segments at these places
as keys, for lengths of its own class and, near its lower end, of the class below.

Many lines may share a segment without being near each other, such as a form
letter with another name in each copy, so lines that share one are never all paired:

* Short lines, which may differ by one edit, are keyed again, by all their text but
  one of ``WINDOWS`` windows, and what is left by that window's text without one
  character. The rows grow in proportion to the lines.
* Longer lines are linked to the first line of their group where they are near it.
  Two such lines need no link of their own. Lines of a crowded group are grouped anew
  by their rarest phrases. All others are compared by length and by a 256-bit sketch of
  their letter pairs, in blocks of bounded size, and only what passes both becomes a row.

Every link is verified by an edit distance within a band, bit-parallel where one edit
is allowed. Only DataFrame operations are used, and text is shuffled for candidates alone.

Of each class of repeated lines the first is kept: that of the smallest document
id, and there the first line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import free_name, let
from ledgerspark.llm.components import connected_components
from ledgerspark.session import materialize

#: Shorter lines are compared as wholes: their segments are common to many unrelated lines.
MIN_CHARS = 40
#: A line may differ by one edit for each so many characters ...
CHARS_PER_EDIT = 50
#: ... up to this many, which is about one other word.
MOST_EDITS = 8
#: Parts of a line to which a single edit is narrowed down before single characters are tried.
WINDOWS = 16
#: Lines of a group that are compared with the others in one task.
BLOCK = 1024
#: Groups of more blocks are grouped anew. A line is then in up to 33 groups, so fewer blocks are cheaper as they are.
CROWDED = 32
#: Other lines that each line is compared with before the rest.
CLOSEST = 4
#: Words of 64 bits in the sketch of a line.
SKETCH_WORDS = 4
#: Lengths by which the common ends of two lines are measured.
STRIDES = (2048, 1024, 512, 256, 128, 64, 32, 16)


def _segment(size: Column, k: Column | int, parts: int) -> tuple[Column, Column]:
    """Start and length of part ``k`` of a line of ``size`` characters."""
    short, longer = F.floor(size / parts).cast("int"), size % parts
    earlier_longer = F.greatest(F.lit(0), longer - (parts - k))
    return short * k + earlier_longer, short + F.when(longer >= parts - k, 1).otherwise(0)


def edits_allowed(size: Column) -> Column:
    """How many edits a line of ``size`` characters may be away from a longer one."""
    return F.least(F.greatest(F.floor(size / CHARS_PER_EDIT), F.lit(1)), F.lit(MOST_EDITS)).cast("int")


def _anchored(segment: Column, width: Column) -> Column:
    """Half of ``segment``, from its first space on if that lies in the first half. Places
    a few characters apart mostly give the same text, and so one key instead of several."""
    space = F.call_function("locate", F.lit(" "), segment)
    return let(space, lambda at: F.substring(segment, F.when(at * 2 <= width, at).otherwise(1), F.shiftright(width, 1) + 1))


def segment_keys(line: Column) -> Column:
    """Hashes of the line's segments, at each place where a line near it can hold them.

    Segments are as long in all lines of a length class. The first ones are placed from
    the line's start and the last ones from its end, whichever has fewer edits between.
    """
    shortest = lambda n: F.greatest(F.floor(n / CHARS_PER_EDIT) * CHARS_PER_EDIT, F.lit(MIN_CHARS)).cast("int")
    length_class = lambda low: F.struct(low.alias("low"), edits_allowed(low).alias("edits"), F.floor(low / (edits_allowed(low) + 1)).cast("int").alias("width"))

    def segments(size: Column, of: Column) -> Column:
        half = F.shiftright(of["width"], 1)

        def segment(k: Column) -> Column:
            reach = F.least(k, of["edits"] - k)
            start = F.when(k == reach, k * of["width"]).otherwise(size - (of["edits"] - k + 1) * of["width"])
            around = F.substring(line, start - reach + 1, of["width"] + 2 * reach)
            return F.struct(k.alias("k"), reach.alias("reach"), around.alias("around"))

        def keys(s: Column) -> Column:
            key = lambda at: F.xxhash64(let(F.substring(s["around"], at, of["width"]), lambda text: _anchored(text, of["width"])), of["low"], s["k"])
            # A place has the key of the one before it if that one leads to a space further on.
            new = lambda at: (at == 1) | (F.call_function("locate", F.lit(" "), F.substring(s["around"], at - 1, half)) <= 1)
            return F.transform(F.filter(F.sequence(F.lit(1), 2 * s["reach"] + 1), new), key)

        return F.flatten(F.transform(F.transform(F.sequence(F.lit(0), of["edits"]), segment), keys))

    def all_keys(size: Column) -> Column:
        classes = F.transform(F.array_distinct(F.array(shortest(size), shortest(size - edits_allowed(size)))), length_class)
        return F.array_distinct(F.flatten(F.transform(classes, lambda of: segments(size, of))))

    return let(F.length(line), all_keys)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether ``a`` becomes ``b`` by at most ``edits`` single-character edits.

    Goes through ``b`` once. For each number of edits up to the limit, one integer holds
    the places in ``a`` that they can have led to: bit ``d`` stands for the place
    ``d - edits`` characters ahead of the place in ``b``. Places outside that band
    would take more edits, so a step costs the same for lines of any length.
    Neither text may be empty.
    """

    def step(reached: Column, equal: Column) -> Column:
        now = [F.get(reached, F.lit(0)).bitwiseAND(equal)]
        for e in range(1, edits + 1):
            fewer = F.get(reached, F.lit(e - 1))
            other = fewer.bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(now[-1], 1))
            now.append(F.get(reached, F.lit(e)).bitwiseAND(equal).bitwiseOR(other))
        return F.array(*now)

    def equal(letters: Column, c: Column, at: Column) -> Column:
        return sum((F.when(F.get(letters, at + (d - edits)) == c, 1 << d).otherwise(0) for d in range(2 * edits + 1)), F.lit(0))

    start = F.array(*(F.lit((1 << edits) * ((2 << e) - 1)) for e in range(edits + 1)))
    steps = let(F.split(a, ""), lambda letters: F.transform(F.split(b, ""), lambda c, at: equal(letters, c, at)))
    ahead = F.length(a) - F.length(b)
    reached = F.get(F.aggregate(steps, start, step), F.lit(edits))
    return (F.abs(ahead) <= edits) & (reached.bitwiseAND(F.call_function("shiftleft", F.lit(1), ahead + edits)) != 0)


def _lines(docs: DataFrame, id: str, text: str) -> DataFrame:
    """The lines that hold anything but white space."""
    rows = docs.select(F.col(id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return rows.where(F.col("line").rlike(r"\S")).withColumn("hash", F.xxhash64("line"))


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key another line has too."""
    common = rows.groupBy(key).agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high")
    return rows.join(common.select(key), key, "left_semi")


def distinct_groups(rows: DataFrame) -> DataFrame:
    """The rows ``key, hash`` of groups of two lines or more. Groups of the same lines are kept
    once: lines near each other share most of their segments, not just one."""
    lines = (F.min("hash").alias("low"), F.max("hash").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("hash")).alias("all"))
    groups = rows.groupBy("key").agg(*lines).where("low <> high")
    return rows.join(groups.groupBy("low", "high", "n", "all").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def near_links(texts: DataFrame) -> DataFrame:
    """Links ``a, b`` between the distinct lines of ``texts`` (``hash, line``) that
    connect all lines one edit apart.

    ``longer`` is 1 where a line is compared with those one character shorter:
    the shorter line's windows then apply.
    """
    rows = texts.select("hash", "line", F.explode(F.array(F.lit(0), F.lit(1))).alias("longer"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(WINDOWS - 1))).alias("window"), (F.length("line") - F.col("longer")).alias("size"))
    start, length = _segment(F.col("size"), F.col("window"), WINDOWS)
    rows = rows.withColumns({"start": start, "length": length + F.col("longer")})
    after = F.substring("line", F.col("start") + F.col("length") + 1, F.length("line"))
    outside = F.xxhash64(F.substring("line", F.lit(1), F.col("start")), after, "size", "window")
    rows = rows.select("hash", "longer", outside.alias("outside"), F.substring("line", F.col("start") + 1, F.col("length")).alias("inside"))
    near = materialize(_shared(rows, "outside"), "line-windows")
    without_one = F.transform(
        F.sequence(F.lit(1), F.length("inside")),
        lambda p: F.xxhash64("outside", F.concat(F.substring("inside", F.lit(1), p - 1), F.substring("inside", p + 1, F.length("inside"))), F.when(F.col("longer") == 0, p).otherwise(0)),
    )
    cut = near.select("hash", "longer", F.explode(without_one).alias("key"))
    same_size = cut.where("longer = 0").drop("longer")
    stars = same_size.join(same_size.groupBy("key").agg(F.min("hash").alias("a")), "key").where("a <> hash").select("a", F.col("hash").alias("b"))
    whole = near.where("longer = 0").select(F.col("hash").alias("a"), F.xxhash64("outside", "inside", F.lit(0)).alias("key"))
    return stars.union(whole.join(cut.where("longer = 1"), "key").select("a", "hash")).distinct()


def pair_sketch(line: Column) -> Column:
    """256 bits, each telling whether the pairs of neighbouring letters that hash to it are odd in
    number. One edit replaces at most two pairs by two others, so it changes at most four bits."""
    pairs = let(F.split(line, ""), lambda letters: F.transform(letters, lambda c, at: F.pmod(F.hash(c, F.get(letters, at + 1)), F.lit(64 * SKETCH_WORDS))))

    def word(hashes: Column, k: int) -> Column:
        bit = lambda h: F.when(F.shiftright(h, 6) == k, F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63))).otherwise(F.lit(0).cast("long"))
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda sketch, h: sketch.bitwiseXOR(bit(h))).alias(f"bits{k}")

    return let(pairs, lambda hashes: F.struct(*(word(hashes, k) for k in range(SKETCH_WORDS))))


def _bits_apart(a: Column, b: Column) -> Column:
    return sum((F.bit_count(a["sketch"][f"bits{k}"].bitwiseXOR(b["sketch"][f"bits{k}"])) for k in range(SKETCH_WORDS)), F.lit(0))


def _may_be_near(a: Column, b: Column) -> Column:
    """Whether the lengths and sketches of two lines leave room for a link."""
    limit = edits_allowed(F.least(a["size"], b["size"]))
    return (F.abs(a["size"] - b["size"]) <= limit) & (_bits_apart(a, b) <= 4 * limit)


def _verified(links: DataFrame, texts: DataFrame, near) -> DataFrame:
    """Those of ``links`` whose lines ``near`` finds near each other."""
    of = lambda side: texts.select(F.col("hash").alias(side), F.col("line").alias(f"line_{side}"))
    return links.join(of("a"), "a").join(of("b"), "b").where(near(F.col("line_a"), F.col("line_b"))).select("a", "b")


def _one_edit(a: Column, b: Column) -> Column:
    return within_edits(a, b, 1)


def _after_common_start(a: Column, b: Column) -> Column:
    """``a`` and ``b`` without the text that both begin with, but for its last few characters, and turned round."""
    equal = lambda at, step: F.substring(a, at + 1, step) == F.substring(b, at + 1, step)
    common = F.aggregate(F.array(*(F.lit(s) for s in STRIDES)), F.lit(0), lambda at, step: at + F.when(equal(at, step), step).otherwise(0))
    rest = lambda line, at: F.reverse(F.substring(line, at + 1, F.length(line)))
    return let(common, lambda at: F.struct(rest(a, at).alias("a"), rest(b, at).alias("b")))


def _edits_allowed_apart(a: Column, b: Column) -> Column:
    """Whether two lines are as near as their length allows, by Spark's own banded distance: for
    several edits, expressions that keep a band in bits take a hundred times as long. Its time grows
    with the square of the length, so what the lines have in common at both ends is left out first."""
    middle = let(_after_common_start(a, b), lambda s: _after_common_start(s["a"], s["b"]))
    edits = let(middle, lambda s: F.levenshtein(s["a"], s["b"], MOST_EDITS))
    return let(edits, lambda n: n.between(0, edits_allowed(F.least(F.length(a), F.length(b)))))


def _first_links(members: DataFrame, lines: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For groups of lines (``key, hash``): verified links ``a, b`` from each group's first line, and
    the rows of the groups, ``settled`` where a line is so linked and needs no other link to those that are."""
    rows = materialize(members.join(lines, "hash").select("key", "it"), "segment-groups")
    groups = rows.groupBy("key").agg(F.min("it").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(groups, "key")
    stars = rows.where((F.col("it.hash") != F.col("first.hash")) & _may_be_near(F.col("first"), F.col("it")))
    stars = materialize(_verified(stars.select(F.col("first.hash").alias("a"), F.col("it.hash").alias("b")).distinct(), texts, _edits_allowed_apart), "first-links")
    linked = stars.select(F.col("a").alias("to"), F.col("b").alias("of"))
    rows = rows.join(linked, (F.col("first.hash") == F.col("to")) & (F.col("it.hash") == F.col("of")), "left")
    settled = F.col("of").isNotNull() | (F.col("it.hash") == F.col("first.hash"))
    return stars, materialize(rows.select("key", "it", settled.alias("settled"), F.ceil(F.col("n") / BLOCK).alias("blocks")), "open-groups")


def rare_phrases(texts: DataFrame) -> DataFrame:
    """Groups ``key, hash`` of the lines of ``texts`` by their rarest phrases of three words, such
    that any two lines as near as their length allows have a group in common.

    One edit touches two words at most, and so four phrases. Of two near lines, each thus lacks at
    most four of the other's phrases for each edit, and they share one of the rarest that are one
    more than that. Lines with no more phrases than that form a group of their own.
    """
    words = F.split("line", " ")
    phrases = let(words, lambda w: F.array_distinct(F.transform(w, lambda word, at: F.xxhash64(word, F.get(w, at + 1), F.get(w, at + 2)))))
    found = texts.select("hash", (4 * edits_allowed(F.length("line"))).alias("lacking"), F.explode(phrases).alias("key"))
    found = materialize(found, "line-phrases")
    counted = found.join(found.groupBy("key").agg(F.count("*").alias("n")), "key")
    lines = counted.groupBy("hash", "lacking").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("phrases"))
    rarest = lines.select("hash", F.explode(F.slice("phrases", 1, F.col("lacking") + 1)).alias("phrase")).where("phrase.n > 1")
    few = lines.where(F.size("phrases") <= F.col("lacking")).select(F.lit(0).cast("long").alias("key"), "hash")
    return rarest.select("phrase.key", "hash").union(few)


def _joining_links(pairs: DataFrame, known: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links that, with the ``known`` ones, connect all near lines among ``pairs`` (``a, b,
    apart``). Each line is first compared with the closest others by sketch; of the rest, only
    pairs that this leaves in different components are compared."""
    sides = pairs.union(pairs.select("b", "a", "apart"))
    closest = sides.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy("apart", "b"))).where(F.col("rank") <= CLOSEST)
    closest = closest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    found = materialize(known.union(_verified(closest, texts, _edits_allowed_apart)), "closest-links")
    parts = materialize(connected_components(found), "line-parts")
    part = lambda side: parts.select(F.col("node").alias(side), F.col("component").alias(f"part_{side}"))
    unjoined = F.coalesce("part_a", "a") != F.coalesce("part_b", "b")
    rest = materialize(pairs.join(part("a"), "a", "left").join(part("b"), "b", "left").where(unjoined).select("a", "b"), "unjoined-pairs")
    return found.union(_verified(rest, texts, _edits_allowed_apart))


def wide_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links ``a, b`` that connect all lines of ``texts`` (``hash, line``) as near as
    their length allows. ``members`` (``key, hash``) tells which lines share a segment."""
    lines = materialize(texts.select("hash", F.struct("hash", F.length("line").alias("size"), pair_sketch(F.col("line")).alias("sketch")).alias("it")), "line-sketches")
    stars, rows = _first_links(members, lines, texts)
    # Crowded groups share a passage that many lines hold. Their lines are grouped anew by what is rare in them.
    crowded = rows.join(rows.where((F.col("blocks") > CROWDED) & ~F.col("settled")).select("key").distinct(), "key", "left_semi")
    crowded = materialize(texts.join(crowded.select("it.hash").distinct(), "hash", "left_semi"), "crowded-lines")
    more_stars, regrouped = _first_links(rare_phrases(crowded), lines, texts)
    rows = rows.where(F.col("blocks") <= CROWDED).union(regrouped)
    # Groups are cut into blocks; each open line meets every block once.
    every = rows.select("key", F.col("it").alias("other"), F.col("settled").alias("other_settled"), F.pmod("it.hash", "blocks").alias("block"))
    still_open = rows.where("not settled").select("key", "it", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    once = F.col("other_settled") | (F.col("it.hash") < F.col("other.hash"))
    pairs = still_open.join(every, ["key", "block"]).where(once & _may_be_near(F.col("it"), F.col("other")))
    pairs = materialize(pairs.select(F.least("it.hash", "other.hash").alias("a"), F.greatest("it.hash", "other.hash").alias("b"), _bits_apart(F.col("it"), F.col("other")).alias("apart")).distinct(), "line-pairs")
    return _joining_links(pairs, stars.union(more_stars), texts)


def _near_lines(docs: DataFrame, classes: DataFrame, id: str, text: str) -> DataFrame:
    """``node, component`` (hashes) for lines with another one near them."""
    members = materialize(distinct_groups(classes.select("hash", F.explode("keys").alias("key"))), "line-candidates")
    wanted = members.select("hash").distinct()
    texts = materialize(_lines(docs, id, text).join(wanted, "hash", "left_semi").groupBy("hash").agg(F.min("line").alias("line")), "candidate-texts")
    # Lines that may differ by one edit, and those one character longer.
    short = texts.where(F.length("line") <= 2 * CHARS_PER_EDIT)
    long = texts.where(F.length("line") >= 2 * CHARS_PER_EDIT)
    return connected_components(_verified(near_links(short), short, _one_edit).union(wide_links(members, long)))


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct document of ``docs``: ``doc_id``, ``text_hash``,
    ``n_lines`` (lines with a word) and ``repeats``, an array of ``line`` (from 0),
    ``first_doc`` and ``first_line``: each line to drop and the line that stays.

    Documents without such lines (null or empty text) have no row. Rows repeated
    with the same id and text are one document. A null id counts as smallest.
    """
    keys = F.when(F.length("line") >= MIN_CHARS, segment_keys(F.col("line")))
    second = F.xxhash64(F.lit(1), "line")
    lines = materialize(_lines(docs, id, text).select("doc_id", "text_hash", "line_no", "hash", second.alias("second"), keys.alias("keys")), "lines")
    place = F.struct("doc_id", "text_hash", "line_no")
    classes = materialize(lines.groupBy("hash", "second").agg(F.min(place).alias("first"), F.any_value("keys").alias("keys")), "line-classes")
    near = _near_lines(docs, classes.where("keys is not null"), id, text)
    joined = classes.select("hash", "first").join(near.withColumnRenamed("node", "hash"), "hash")
    kept = joined.groupBy("component").agg(F.min("first").alias("kept"))
    kept = materialize(joined.join(kept, "component").groupBy("hash").agg(F.min("kept").alias("kept")), "near-lines")
    first = classes.select("hash", "second", "first").join(kept, "hash", "left").select("hash", "second", F.coalesce("kept", "first").alias("first"))
    found = lines.select("doc_id", "text_hash", "line_no", "hash", "second").join(first, ["hash", "second"])
    repeat = F.struct(F.col("line_no").alias("line"), F.col("first.doc_id").alias("first_doc"), F.col("first.line_no").alias("first_line"))
    return found.groupBy("doc_id", "text_hash").agg(
        F.count_distinct("line_no").alias("n_lines"), F.sort_array(F.collect_set(F.when(~place.eqNullSafe(F.col("first")), repeat))).alias("repeats")
    )


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds.

    Documents that lose every line with a word are dropped: all they said
    stands elsewhere. Other documents, blank lines and all other columns stay.
    """
    found = repeated_lines(docs, id, text).where(F.size("repeats") > 0)
    doc, hash, drop, empty = (free_name(docs, name) for name in ("of_doc", "of_text", "dropped", "is_empty"))
    found = found.select(F.col("doc_id").alias(doc), F.col("text_hash").alias(hash), F.col("repeats.line").alias(drop), (F.size("repeats") == F.col("n_lines")).alias(empty))
    match = docs[id].eqNullSafe(found[doc]) & (F.xxhash64(docs[text]) == found[hash])
    left = let(
        F.split(text, "\n"),
        lambda lines: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop), lambda k: F.get(lines, k)), "\n"),
    )
    kept = docs.join(found, match, "left").where(F.col(empty).isNull() | ~F.col(empty))
    return kept.withColumn(text, F.when(F.col(drop).isNull(), F.col(text)).otherwise(left)).select(*docs.columns)
