"""Removing lines that repeat across documents, exactly or with a few edits.

Lines are compared letter by letter and, so that a replaced word counts once,
also word by word. How many edits are allowed grows with the length. Two lines
at most ``k`` edits apart share at least one of ``k + 1`` segments, moved by no
more places than there are segments on its nearer side. Each distinct line is
listed under its segments, and looked up under the pieces of itself that such a
segment of another line can be. An edit distance that only follows a narrow band
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.staging import sent_if_small, staged
from ledgerflow.sources.tables import read_table

#: Lengths from which a line may differ by so many letters, and by so many words.
LETTER_EDITS = {16: 1, 32: 2}
WORD_EDITS = {16: 2, 32: 3, 64: 5, 128: 8}
#: Texts of this length and more are one class.
LARGEST_CLASS = 2048
#: Lines of each key that all others are compared with first.
LEADERS = 2
#: Code points that stand for words, all written with four hexadecimal digits.
WORD_SIGNS = range(0x1000, 0xD800)


def _edits(length: Column, allowed: dict[int, int]) -> Column:
    """How many edits a length allows, 0 below the least one."""
    return F.coalesce(*[F.when(length >= least, k) for least, k in sorted(allowed.items(), reverse=True)], F.lit(0))


def _places(least: int, edits: int, by_word: bool) -> list[str]:
    """Where texts from a length on have their segments, and where else another text can have the same.

    The later half is counted from the end, so that texts of any length agree.
    """
    size, places = least // (edits + 1), []
    for i in range(edits + 1):
        after = edits - i
        for shift in range(-min(i, after), min(i, after) + 1):
            at = 1 + i * size + shift if i <= after else shift - (after + 1) * size
            places.append(f"named_struct('at', {at}, 'size', {size}, 'segment', {least * 100 + i}, 'listed', {shift == 0}, 'by_word', {by_word})")
    return places


def _segments(length: Column, allowed: dict[int, int], by_word: bool) -> Column:
    """Places of the segments that a text is looked up under, and whether it is also listed under them.

    Each length class, from a power of two to the next, has segments of one size.
    Texts just above a class also count to it, as edits can lead there.
    """
    places, below, edits, least = F.expr(f"slice(array({_places(1, 0, by_word)[0]}), 1, 0)"), [], 0, min(allowed)
    while least <= LARGEST_CLASS:
        before, edits = edits, allowed.get(least, edits)
        own = _places(least, edits, by_word)
        places = (F.when(length >= least + before, F.expr(f"array({','.join(own)})"))
                  .when(length >= least, F.expr(f"array({','.join(own + below)})")).otherwise(places))
        below, least = own, 2 * least
    return places


def segment_keys(lines: DataFrame) -> DataFrame:
    """The hashes that lines are looked up under: id, key and whether the line is also listed there.

    One edited letter changes two words at most, by a space. So lines of many words
    that differ by a few letters are also close word by word, and need no segments of letters.
    """
    most = max(LETTER_EDITS.values())
    many = min(n for n, edits in WORD_EDITS.items() if edits >= 2 * most) + most
    lines = lines.where(F.length("line") >= min(LETTER_EDITS)).select("id", "line", F.split("line", " ").alias("words"))
    lines = lines.withColumns({"n_words": F.size("words"), "n_letters": F.length("line")})
    letters = _segments(F.when(F.col("n_words") < many, F.col("n_letters")), LETTER_EDITS, by_word=False)
    places = lines.select("id", "line", "words", F.explode(F.concat(letters, _segments(F.col("n_words"), WORD_EDITS, by_word=True))).alias("p"))
    return places.select("id", F.when(F.col("p.by_word"), F.expr("xxhash64(p.segment, slice(words, p.at, p.size))"))
                         .otherwise(F.expr("xxhash64(p.segment, substring(line, p.at, p.size))")).alias("key"), "p.listed")


def _words(words: Column) -> Column:
    """The words of a line with one sign for each."""
    def sign(word: Column) -> Column:
        return F.hex(F.pmod(F.xxhash64(word), F.lit(len(WORD_SIGNS))) + WORD_SIGNS.start)
    return F.decode(F.unhex(F.array_join(F.transform(words, sign), "")), "UTF-16BE")


def _lines(docs: DataFrame) -> DataFrame:
    """The lines of each document that are not blank."""
    rows = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    return rows.where(F.trim("line") != "")


def _measured(lines: DataFrame) -> DataFrame:
    """Lines as letters and as words, with their lengths and the edits these allow."""
    lines = lines.withColumn("words", _words(F.split("line", " ")))
    for column, allowed in (("line", LETTER_EDITS), ("words", WORD_EDITS)):
        length = F.length(column)
        lines = lines.withColumns({f"{column}_length": length, f"{column}_edits": _edits(length, allowed)})
    return lines


def _close(a: str, b: str) -> Column:
    """Whether few edits turn one measured line into another, letter by letter or word by word.

    An edited letter changes two words at most, so lines with more changed words need no look at their letters.
    """
    def within(column: str, edits: Column) -> Column:
        return ((F.abs(F.col(f"{a}.{column}_length") - F.col(f"{b}.{column}_length")) <= edits)
                & (F.call_function("levenshtein", F.col(f"{a}.{column}"), F.col(f"{b}.{column}"), edits) >= 0))

    words, letters = (F.least(f"{a}.{column}_edits", f"{b}.{column}_edits") for column in ("words", "line"))
    return within("words", F.greatest(words, 2 * letters)) & (((words > 0) & within("words", words)) | ((letters > 0) & within("line", letters)))


def _shared_keys(lines: DataFrame) -> DataFrame:
    """Lines under the keys that they share with others: key, id and whether the line is listed there."""
    same = Window.partitionBy("key")
    keys = segment_keys(lines).withColumns({"least": F.min("id").over(same), "most": F.max("id").over(same), "found": F.bool_or("listed").over(same)})
    return staged(keys.where("found and least <> most").groupBy("key", "id").agg(F.bool_or("listed").alias("listed")), "key-lines")


def _line_groups(lines: DataFrame) -> DataFrame:
    """Lines that links of a few edits connect, as node and component.

    Writing down all close pairs of a key would take the square of their number.
    So each key first compares all its lines with one of them, chosen by hash, and
    lines that this connects need no more pairs among themselves. A second round
    chooses from lines that are not close to the first. Lines that are still apart
    then look for one close line in the largest group of their key, and only those
    that find none are compared with each other.
    """
    sharing = _shared_keys(lines)
    ids = staged(sharing.select("id").distinct(), "line-ids")
    texts = staged(_measured(lines.select("id", "line").join(sent_if_small(ids), "id", "left_semi")), "line-texts")
    members, outside, links, led_by = sharing, sharing, None, None
    for turn in range(LEADERS):
        leaders = staged(outside.where("listed").groupBy("key").agg(F.min_by("id", F.xxhash64("id", F.lit(turn))).alias("leader")), "leading-lines")
        led_by = leaders if led_by is None else led_by.union(leaders)
        led = members.join(leaders, "key").where("id <> leader").select(
            "key", "id", "listed", F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
        pairs = led.select("a", "b").distinct()
        found = staged(pairs.join(texts.alias("x"), F.col("a") == F.col("x.id")).join(texts.alias("y"), F.col("b") == F.col("y.id"))
                       .where(_close("x", "y")).select("a", "b"), "line-links")
        # The next round leaves out this leader, which is settled with all lines of its key.
        members, outside = led.select("key", "id", "listed"), led.join(found, ["a", "b"], "left_anti")
        links = found if links is None else links.union(found)
    groups = staged(components(links), "line-groups")

    # Within a key, pairs of the largest group with itself are settled, and so are all pairs with a leader.
    members = staged(sharing.join(groups.toDF("id", "component"), "id", "left")
                     .select("key", "id", "listed", F.coalesce("component", "id").alias("group")), "grouped-lines")
    largest = (members.groupBy("key", "group").agg(F.count("*").alias("n")).groupBy("key")
               .agg(F.max_by("group", "n").alias("largest"), F.count("*").alias("groups"), F.sum("n").alias("lines"))
               .where("groups > 1 and lines > 2"))
    apart = members.join(largest, "key").join(led_by.withColumnRenamed("leader", "id"), ["key", "id"], "left_anti")
    rest = staged(apart.join(texts, "id"), "lines-apart")
    key = (F.col("a.key") == F.col("b.key")) & (F.col("a.listed") | F.col("b.listed"))
    others = rest.where("group <> largest")
    # One close line is enough to join the largest group, which is named after one of its lines.
    joining = staged(others.alias("a").join(rest.where("group = largest").alias("b"), key & _close("a", "b"), "left_semi")
                     .select("id", "largest").distinct(), "joining-lines")
    others = others.join(joining.select("id", F.lit(True).alias("joins")).distinct(), "id", "left")
    a, b = others.where("joins is null").alias("a"), others.alias("b")
    links = a.join(b, key & (F.col("a.group") != F.col("b.group")) & (F.col("b.joins").isNotNull() | (F.col("a.id") < F.col("b.id"))) & _close("a", "b"))
    return components(links.select("a.id", "b.id").toDF("a", "b").union(joining).union(groups))


def deduplicate_lines(docs: DataFrame, drop_emptied: bool = False) -> DataFrame:
    """All columns of ``docs``, with repeated lines taken out of ``text``.

    Of lines that are equal, or linked by a few edits each, the one in the
    document with the smallest doc_id stays, once. ``LETTER_EDITS`` and
    ``WORD_EDITS`` say how many edits, by the length of the shorter line; still
    shorter lines are only compared for equality. Blank lines always stay.
    ``n_chars``, where there is such a column, follows the text. A null text
    stays null. Rows that share a doc_id keep the same lines, and rows without
    one lose only lines that they repeat themselves. ``drop_emptied`` leaves out
    documents that had text and have none left.
    """
    lines = _lines(docs.select("doc_id", "text").where("doc_id is not null"))
    distinct = staged(lines.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                      .withColumn("id", F.xxhash64("line")), "distinct-lines")
    close = _line_groups(distinct).toDF("id", "group")
    seen = staged(distinct.select("id", "first", "last").join(close, "id", "left").where("first <> last or group is not null"), "seen-lines")
    stays = seen.where("group is not null").groupBy("group").agg(F.min(F.struct("first", "id")).alias("stays"))
    repeated = staged(seen.join(stays, "group", "left").select("id", F.when(F.coalesce(F.col("id") == F.col("stays.id"), F.lit(True)), F.col("first"))
                                                               .alias("only_in")), "repeated-lines")
    dropped = (lines.select("doc_id", F.xxhash64("line").alias("id")).join(repeated, "id").where("only_in is null or doc_id <> only_in")
               .groupBy("doc_id").agg(F.collect_set("id").alias("ids")).toDF("~doc_id", "~dropped"))

    # Blank lines get their place as a mark, so that only others can be equal. Texts without equal lines need no marks.
    marked = F.transform("~own", lambda l, i: F.when(F.trim(l) == "", F.concat(i.cast("string"), F.lit("\n"), l))
                         .otherwise(F.concat(F.lit("\n"), l)))
    plain = F.transform(F.array_distinct(marked), lambda l: F.substring(l, F.instr(l, F.lit("\n")) + 1, F.length(l)))
    plain = F.when(F.size(F.array_distinct("~own")) == F.size("~own"), F.col("~own")).otherwise(plain)
    kept = F.when(F.col("~dropped").isNull(), plain).otherwise(F.filter(plain, lambda l: ~F.array_contains("~dropped", F.xxhash64(l))))
    joined = docs.join(dropped.hint("shuffle_hash"), F.col("doc_id") == F.col("~doc_id"), "left").withColumns({"~before": F.trim("text") != "", "~own": F.split("text", "\n")})
    joined = joined.withColumn("text", F.array_join(kept, "\n"))
    if drop_emptied:
        joined = joined.where(~F.coalesce("~before", F.lit(False)) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that no earlier document has."""
    return deduplicate_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
