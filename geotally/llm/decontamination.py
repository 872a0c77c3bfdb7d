"""Benchmark decontamination by question templates.

Numbers, units after a number, and names inside a sentence become typed
placeholders, so that a question asked again with other figures or people still
has the same template.  A capitalised word that starts a sentence may be a name or not,
so it is read both ways.  Templates are cut into windows of five words; windows of
documents and benchmark items meet in a hash join.  An item is suspected in a
document when matching windows cover at least 0.8 of its words.  An item of fewer than
five words is looked for whole and word for word.  Characters of scripts that are
written without spaces count as words.

Most documents need no windows.  An item that is covered so far lends the document all
but a fifth of its words, so of its least common ones some must occur there.  Only
documents with enough of these clues go on.

Suspected pairs go through a slot check: the values behind the placeholders of
matching windows are paired up, and each value of the item must stand for one
value in the document.  Texts that merely share a sentence pattern fail it.  One
occurrence that passes is enough, whatever else the document holds: windows are
checked at each exact alignment of item and document, at neighbouring alignments
together (words were put in or left out), and over the whole document.

Null and empty texts match nothing.  Findings are one row per document and item;
repeated rows of a document give no further ones.  Rows with a null id are told apart by
their texts.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.shared import let, stored, text_of
from geotally.operators.joins import bounded_broadcast

WINDOW = 5
MIN_COVERED = 0.8
#: Share of slot bindings that must be unambiguous; a question that a document
#: repeats with a second set of values still has half.
MIN_CONSISTENT = 0.5
#: Words put in or left out within one occurrence that the slot check allows for.
SHIFTED = 8
#: Most benchmark windows that are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

#: Clues that a document needs beside those that an item may lack.
CLUES = 12

#: Mark of a capitalised word that may be a name; a private-use character.
MAYBE = "\ue000"

UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days "
         "weeks months years miles meters metres kilometers kilometres grams kilograms pounds "
         "liters litres dollars cents euros percent degrees").split()


#: Scripts without spaces between words: Thai and Lao, Burmese, Khmer, then Chinese and Japanese.
#: Ranges are much faster to test than script names.
UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u2FDF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF"
            r"\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]")


def _spaced(text: Column) -> Column:
    """``text`` with spaces around characters that are words of their own."""
    return F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)


def words(text: Column) -> Column:
    """Words of a text; numbers keep their inner marks, names start with '@' or MAYBE.

    Letters that follow a digit are a new word: '5kg' reads as '5 kg'.
    """
    named = F.regexp_replace(F.translate(text, MAYBE, " "), r"(?<=[\p{Ll}\p{Nd},;] )(?=\p{Lu}\p{Ll})", "@")
    named = F.regexp_replace(named, r"(?<![\p{L}\p{Nd}@])(?=\p{Lu}\p{Ll})", MAYBE)
    other = rf"[^\p{{L}}\p{{Nd}}\s@{MAYBE}]+"
    bare = F.regexp_replace(named, rf"(?<!\p{{Nd}}){other}|{other}(?!\p{{Nd}})|(?<=\p{{Nd}})(?=\p{{L}})", " ")
    return F.split(F.trim(F.lower(F.regexp_replace(_spaced(bare), r"\s+", " "))), " ")


def templates(spoken: Column) -> Column:
    """Both templates of some words: numbers, units and names as typed placeholders.

    Words that may be names are literal in the first and names in the second.
    """
    line = F.concat(F.lit(" "), F.array_join(spoken, " "), F.lit(" "))
    line = F.regexp_replace(line, r"(?<= )\p{Nd}[^ ]*", "#number")
    line = F.regexp_replace(line, rf"(?<=#number )({'|'.join(UNITS)})(?= )", "#unit")
    line = F.trim(F.regexp_replace(line, r"(?<= )@[^ ]+", "#name"))
    return let(line, lambda known: F.array(
        F.split(F.translate(known, MAYBE, ""), " "),
        F.split(F.regexp_replace(known, rf"{MAYBE}[^ ]+", "#name"), " ")))


def windows(form: Column, size: int = WINDOW) -> Column:
    """Hashes of all runs of ``size`` words."""
    return let(form, lambda known: F.when(F.size(known) >= size, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(known) - size + 1, F.lit(1))),
        lambda i: F.xxhash64(F.lit(size), F.slice(known, i, size)))))


def _plain(spoken: Column) -> Column:
    """Words without the marks of names."""
    return F.transform(spoken, lambda word: F.translate(word, f"@{MAYBE}", ""))


def _slots(rows: DataFrame, short: Sequence[int]) -> DataFrame:
    """Windows of ``rows`` (id, spoken) with the values behind their placeholders.

    Windows of the sizes in ``short`` hold the words as they are.
    """
    forms = rows.select("id", "spoken", F.explode(templates(F.col("spoken"))).alias("form"))
    value = let(_plain(F.col("spoken")), lambda spoken: F.transform(
        "form", lambda word, i: F.when(word.startswith("#"), F.get(spoken, i))))
    found = (forms.withColumn("value", value)
             .select("*", F.posexplode(windows(F.col("form"))).alias("at", "window"))
             .select("id", "at", "window", F.slice("value", F.col("at") + 1, WINDOW).alias("value")))
    for size in short:
        found = found.unionByName(rows.select(
            "id", F.posexplode(windows(_plain(F.col("spoken")), size)).alias("at", "window"),
            F.array().cast("array<string>").alias("value")))
    return found.distinct()


def _clues(items: DataFrame) -> DataFrame:
    """(item, word, bit, needed): a document with the item has words with ``needed`` bits.

    An item without enough plain words has the empty word, which every document has.
    """
    certain = F.when(F.col("size") < WINDOW, _plain(F.col("spoken"))).otherwise(templates(F.col("spoken"))[1])
    plain = F.filter(F.array_distinct(certain), lambda word: word.rlike(r"^\p{L}+$"))
    lacking = F.when(F.col("size") < WINDOW, 0).otherwise(
        F.floor(F.col("size") * (1 - MIN_COVERED) + 0.001)).cast("int")
    known = items.select(F.col("id").alias("item"), lacking.alias("lacking"), F.explode_outer(plain).alias("word"))
    common = F.count("word").over(Window.partitionBy("word"))
    rarest = Window.partitionBy("item").orderBy(F.isnull("word"), "common", F.desc(F.length("word")), "word")
    rare = (known.withColumn("common", common).withColumn("rank", F.row_number().over(rarest))
            .where(F.col("rank") <= F.col("lacking") + CLUES))
    listed = F.count("word").over(Window.partitionBy("item"))
    needed = F.greatest(listed - F.col("lacking"), F.lit(1))
    # Found words are counted as bits; words of a long item share bits, so fewer are needed.
    return (rare.withColumn("enough", listed > F.col("lacking")).where(F.col("enough") | (F.col("rank") == 1))
            .select("item", F.when(F.col("enough"), F.col("word")).otherwise("").alias("word"),
                    F.call_function("shiftleft", F.lit(1).cast("long"), F.col("rank") % 63).alias("bit"),
                    F.ceil(needed / F.greatest(F.ceil(listed / 63), F.lit(1))).alias("needed")))


def _with_clues(texts: DataFrame, items: DataFrame) -> DataFrame:
    """The ids of ``texts`` (id, text) that have enough clues of some item."""
    runs = F.split(F.lower(_spaced(F.col("text"))), r"\P{L}+")
    seen = texts.select("id", F.explode(F.concat(F.array(F.lit("")), runs)).alias("word"))
    return (seen.join(bounded_broadcast(_clues(items), BROADCAST_WINDOWS), "word")
            .groupBy("id", "item").agg(F.bit_count(F.bit_or("bit")).alias("clues"), F.max("needed").alias("needed"))
            .where("clues >= needed").select("id").distinct())


def _covered(places: Column, size: Column) -> Column:
    """Share of an item's ``size`` words that the windows at ``places`` cover."""
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        places, lambda p: F.sequence(p, p + F.least(size, F.lit(WINDOW)) - 1)))))
    return covered / size


def _bindings(matches: DataFrame) -> DataFrame:
    """(id, item, consistent): the best occurrence among ``matches`` that covers the item."""
    shift = F.col("at") - F.col("item_at")
    # Two alignments less than SHIFTED apart share one of the overlapping ranges.
    near = F.floor(shift / SHIFTED)
    scope = lambda kind, at: F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at"))
    scopes = F.array(scope("exact", shift), scope("near", near), scope("near", near + 1),
                     scope("all", F.lit(0)))
    fact = lambda place, pair: F.struct(
        place.cast("int").alias("place"), pair["item_value"].cast("string").alias("item_value"),
        pair["value"].cast("string").alias("value"))
    none = F.struct(F.lit(None).alias("item_value"), F.lit(None).alias("value"))
    pairs = F.filter(F.arrays_zip("item_value", "value"), lambda p: p["item_value"].isNotNull())
    facts = F.concat(F.array(fact(F.col("item_at"), none)),
                     F.transform(pairs, lambda p: fact(F.lit(None), p)))
    return (matches.select("id", "item", "size", F.explode(scopes).alias("scope"), facts.alias("facts"))
            .select("id", "item", "size", "scope", F.explode("facts").alias("fact")).distinct()
            .groupBy("id", "item", "size", "scope")
            .agg(F.collect_set("fact.place").alias("places"), F.count("fact.item_value").alias("pairs"),
                 F.size(F.collect_set("fact.item_value")).alias("bound"))
            .where(_covered(F.col("places"), F.col("size")) >= MIN_COVERED)
            .groupBy("id", "item").agg(F.max(F.when(F.col("pairs") == 0, 1.0).otherwise(
                F.col("bound") / F.col("pairs"))).alias("consistent")))


def _key(id_col: str, text_col: str) -> Column:
    """What tells documents apart: their id, and their text where ids are null or repeated."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_of(text_col)).alias("text_hash"))


def _find(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str,
          item_text_col: str) -> DataFrame:
    """``find_leaks`` with the key of each document in place of its id."""
    items = benchmark.select(F.col(item_col).alias("id"), words(text_of(item_text_col)).alias("spoken"))
    items = stored(items.where(F.col("spoken")[0] != "").withColumn("size", F.size("spoken")), "decontamination")
    sizes = items.select(F.col("id").alias("item"), "size")
    short = sorted(r["size"] for r in items.where(F.col("size") < WINDOW).select("size").distinct().collect())
    parts = _slots(items.where(F.col("size") >= WINDOW), [])
    for size in short:
        parts = parts.unionByName(_slots(items.where(F.col("size") == size), [size]))
    targets = bounded_broadcast(parts.select(
        F.col("id").alias("item"), F.col("at").alias("item_at"), "window",
        F.col("value").alias("item_value")), BROADCAST_WINDOWS)

    # Stored ids have a known size, by which Spark picks the kind of join.
    texts = docs.select(_key(id_col, text_col).alias("id"), text_of(text_col).alias("text"))
    likely = texts.join(stored(_with_clues(texts, items), "decontamination"), "id", "left_semi")
    seen = likely.select("id", F.explode(let(words(F.col("text")), lambda spoken: let(
        templates(spoken), lambda forms: F.flatten(F.array_compact(F.array(
            windows(forms[0]), windows(forms[1]), *(windows(_plain(spoken), size) for size in short)))))))
        .alias("window"))
    matched = (seen.join(targets.select("window", "item", "item_at"), "window")
               .groupBy("id", "item").agg(F.collect_set("item_at").alias("places")))
    suspects = stored(
        matched.join(sizes, "item").select(
            "id", "item", "size", _covered(F.col("places"), F.col("size")).alias("covered"))
        .where(F.col("covered") >= MIN_COVERED), "decontamination")

    again = texts.join(suspects.select("id").distinct(), "id", "left_semi")
    values = _slots(again.select("id", words(F.col("text")).alias("spoken")), short)
    bound = _bindings(values.join(targets, "window").join(suspects, ["id", "item"]))
    return (suspects.join(bound, ["id", "item"])
            .where(F.col("consistent") >= MIN_CONSISTENT)
            .select("id", F.col("item").alias(item_col), "covered", "consistent"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """(id, item id, covered, consistent) for each item found in a document."""
    found = _find(docs, benchmark, id_col, text_col, item_col, item_text_col)
    return found.select(F.col("id.id").alias(id_col), item_col, "covered", "consistent")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = _find(docs, benchmark, id_col, text_col, "item_id", "text")
    leaked = stored(found.select(F.col("id").alias("key")).distinct(), "decontamination")
    return docs.join(leaked, _key(id_col, text_col) == leaked["key"], "left_anti")
