"""Benchmark decontamination by templates: finds leaked items even with other numbers or names.

Texts become templates: numbers, units and names turn into typed placeholders, other words
stay.  Numbers may be spelled out, and names or numbers in a row share one placeholder, so that
"Tom Miller" can become "Anna Lee Smith".  Windows of template words are hash-joined with those of the benchmark.  Where an item's
windows recur in a document at one offset, the words behind the placeholders are compared: a
copy has the same ones, a re-parameterised question mostly replaces each of them consistently.
Windows that go against a value's commonest replacement don't count, the others do.

Many items can share a stock phrase.  So a document is first paired with an item by the item's
rarest windows only, as many as it takes for every document over the threshold to hold one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wortlaut.llm.words import Codebook, SHINGLE_WORDS, column_rows, map_texts, windows
from wortlaut.operators.joins import join_small
from wortlaut.session import ROW_KEY, materialize, with_row_key

MIN_SHARE = 0.5  # of an item's windows
MIN_RUN = 50  # words in a row that count whatever their share of a long item
MIN_PLAIN_WORDS = 2  # in a window: placeholders alone say nothing
FILTER_BITS = 1 << 24

# Units of measure and money that follow a number: symbols, English, German, French, Spanish.
UNITS = frozenset("""mm cm m km in ft yd mi g kg mg t lb oz ml l s sec min h hr ms kmh mph hz w kw v
seconds minutes hours days weeks months years meters metres kilometers kilometres miles feet inches grams
kilograms liters litres dollars euros cents pounds percent degrees
sekunden minuten stunden tage tagen wochen monate monaten jahre jahren meter metern kilometer kilometern
meilen gramm kilogramm liter litern euro prozent grad
secondes heures jours semaines mois ans mètres kilomètres grammes litres degrés
segundos minutos horas días semanas meses años metros kilómetros gramos litros grados""".split())

# Number words from which longer ones are built: English, German, French, Spanish.
_NUMBER_WORDS = "|".join("""zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
null eins zwei drei vier fünf sechs sieben acht neun zehn elf zwölf sechzehn siebzehn zwanzig dreißig vierzig
fünfzig sechzig siebzig achtzig neunzig hundert tausend
deux trois quatre cinq sept huit neuf dix onze douze treize quatorze quinze seize vingts vingt trente quarante
cinquante soixante cents cent mille
dos tres cuatro cinco seis siete ocho nueve diez doce trece catorce quince veinte veinti treinta cuarenta
cincuenta sesenta setenta ochenta noventa cien ciento mil""".split())
_SPELLED = re.compile(f"(?:ein(?:und)?)?(?:{_NUMBER_WORDS})(?:(?:-et-|-|und|y)?(?:{_NUMBER_WORDS}|une?|ein))*")
_NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*([a-z%°]*)", re.IGNORECASE)
_EDGES = ".,;:!?\"'()[]{}<>|*#%&“”„’«»"
_SENTENCE_END = (".", "!", "?", ":")

# A token's 64-bit code: four bits of kind and flags, the rest from the word.
_PLAIN, _NUMERIC, _UNIT = 0, 1, 2
_CAPITAL, _ENDS = 4, 8
_KIND_BITS = np.uint64(15)
_NAME_CODE, _UNIT_CODE = np.uint64(0xA5A5 << 4), np.uint64(0xCAFE << 4)


def _token_code(token: str) -> int:
    word = token.strip(_EDGES)
    ends = _ENDS if token.rstrip("\"')]”’»").endswith(_SENTENCE_END) else 0
    if not word:
        return ends  # a mark alone
    lower = word.lower()
    if _NUMBER.fullmatch(word) or _SPELLED.fullmatch(lower):
        return 0xBEEF << 4 | _NUMERIC | ends
    unit = _UNIT if lower in UNITS else _PLAIN
    capital = _CAPITAL if word[0].isupper() and not word.isupper() else 0
    return (xxhash.xxh3_64_intdigest(lower) & ~15 | 1 << 63) | unit | capital | ends


def template(book: Codebook, tokens: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template codes, which of them are placeholders, and the number of each one's first token.

    The numbers have one entry more, so that two neighbours enclose a placeholder's tokens.
    """
    raw = book.codes(tokens)
    flags = raw & _KIND_BITS
    codes = raw & ~_KIND_BITS
    new_sentence = np.ones(len(raw), dtype=bool)
    new_sentence[1:] = (flags[:-1] & np.uint64(_ENDS)) > 0
    kept = np.flatnonzero(codes != 0)
    codes, flags, new_sentence = codes[kept], flags[kept], new_sentence[kept]
    number = (flags & np.uint64(_NUMERIC)) > 0
    unit = (flags & np.uint64(_UNIT)) > 0
    unit[:1] = False
    unit[1:] &= number[:-1]
    name = ((flags & np.uint64(_CAPITAL)) > 0) & ~new_sentence & ~unit
    codes[unit], codes[name] = _UNIT_CODE, _NAME_CODE
    slot = number | unit | name
    first = np.ones(len(codes), dtype=bool)
    first[1:] = ~slot[1:] | (codes[1:] != codes[:-1]) | new_sentence[1:]
    return codes[first], slot[first], np.append(kept[first], len(tokens))


def _told(slots: np.ndarray, size: int) -> np.ndarray:
    """Which windows have enough plain words."""
    n = len(slots) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    total = np.concatenate([[0], np.cumsum(slots)])
    return total[size:] - total[:n] <= size - MIN_PLAIN_WORDS


def _filter_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = np.uint64(FILTER_BITS - 1)
    return (codes & bits).astype(np.int64), (codes >> np.uint64(40)).astype(np.int64)


WINDOW_SCHEMA = "at int, size int, code long, slots array<string>"


def _window_rows(key: str, known: np.ndarray | None = None, sizes: list[int] | None = None):
    """Rows of template windows of the given ``sizes``, or of five words or the whole shorter text.

    With ``known`` only the windows that its bits allow for.
    """
    def run(batches):
        book = Codebook(_token_code)
        for batch in batches:
            out: dict[str, list] = {key: [], "at": [], "size": [], "code": [], "slots": []}
            for row_id, text in column_rows([batch], key, "text"):
                tokens = (text or "").split()
                codes, slots, places = template(book, tokens)
                for size in sizes or [min(SHINGLE_WORDS, max(len(codes), 1))]:
                    found, told = windows(codes, size), _told(slots, size)
                    if known is not None and len(found):
                        one, two = _filter_places(found)
                        told &= known[one] & known[two]
                    for at in np.flatnonzero(told):
                        out[key].append(row_id)
                        out["at"].append(int(at))
                        out["size"].append(size)
                        out["code"].append(int(found[at].astype(np.int64)))
                        out["slots"].append([" ".join(t.strip(_EDGES).lower() for t in tokens[places[i]:places[i + 1]])
                                             for i in range(at, at + size) if slots[i]])
            yield pa.RecordBatch.from_pydict({
                key: pa.array(out[key], pa.int64()), "at": pa.array(out["at"], pa.int32()), "size": pa.array(out["size"], pa.int32()),
                "code": pa.array(out["code"], pa.int64()), "slots": pa.array(out["slots"], pa.list_(pa.string()))})
    return run


def _known_bits(item_windows: DataFrame) -> np.ndarray:
    """Fixed-size filter of all window codes of the benchmark, merged on the executors."""
    def run(batches):
        seen = np.zeros(FILTER_BITS, dtype=bool)
        for batch in batches:
            for places in _filter_places(batch.column("code").to_numpy().view(np.uint64)):
                seen[places] = True
        packed = np.packbits(seen).view(np.int64)
        used = np.flatnonzero(packed)
        yield pa.RecordBatch.from_pydict({"word": pa.array(used, pa.int64()), "bits": pa.array(packed[used], pa.int64())})

    merged = (item_windows.select("code").transform(map_texts, run, "word long, bits long")
              .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    packed = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    packed[merged["word"].to_numpy(dtype=np.int64)] = merged["bits"].to_numpy(dtype=np.int64)
    return np.unpackbits(packed.view(np.uint8)).astype(bool)


def _agreeing(hits: list[tuple[int, list, list]]) -> tuple[set[int], set[int]]:
    """Item windows that count at one offset, and those of them with the item's own values.

    ``hits`` has each window's place in the item, the item's values and the document's.  Values
    can be equal by chance in the item and differ in a copy, so each value's commonest
    counterpart decides; the item's own values always count.
    """
    counts = Counter(pair for _, mine, theirs in hits for pair in zip(mine, theirs))
    ranked = sorted(counts, key=lambda pair: (counts[pair], pair[0] == pair[1], pair))
    counterpart = dict(ranked)  # the commonest comes last and stays
    own = {at for at, mine, theirs in hits if mine == theirs}
    return own | {at for at, mine, theirs in hits if all(counterpart[m] == t for m, t in zip(mine, theirs))}, own


def _longest_run(found: set[int], item_ats: list[int]) -> int:
    """Most words of an item in a row whose windows were all found."""
    longest, start = 0, None
    for at in item_ats:
        if at not in found:
            start = None
            continue
        start = at if start is None else start
        longest = max(longest, at - start + SHINGLE_WORDS)
    return longest


def _matches(min_share: float, min_run: int):
    """Rows of documents and the items they hold, from all windows that both share."""
    def run(batches):
        for batch in batches:
            out = []
            for doc_id, item_id, item_ats, hits in column_rows([batch], "doc_id", "item_id", "item_ats", "hits"):
                by_offset = defaultdict(list)
                for hit in hits:
                    by_offset[hit["offset"]].append((hit["item_at"], hit["item_slots"], hit["slots"]))
                found, own, run_words = set(), set(), 0
                for occurrence in by_offset.values():
                    agreeing, same = _agreeing(occurrence)
                    found |= agreeing
                    own |= same
                    run_words = max(run_words, _longest_run({at for at, _, _ in occurrence}, item_ats))
                share = len(found) / len(item_ats)
                if share >= min_share or run_words >= min_run:
                    out.append((doc_id, item_id, share, own == {hit["item_at"] for hit in hits}))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(columns[0], pa.int64()), "item_id": pa.array(columns[1], pa.int64()),
                "share": pa.array(columns[2], pa.float64()), "same_values": pa.array(columns[3], pa.bool_())})
    return run


def _telling_windows(item_windows: DataFrame, min_share: float, min_run: int) -> DataFrame:
    """``item_id, code``: the windows of each item that fewest items share, enough to miss no leak.

    Who holds ``min_share`` of n windows holds one of any n - min_share * n + 1.  Who holds a run
    of ``min_run`` words holds a whole block of half as many windows, and so its rarest.
    """
    items = item_windows.groupBy("code").agg(F.countDistinct("item_id").alias("items"))
    block = F.floor(F.col("at") / max((min_run - SHINGLE_WORDS + 1) // 2, 1))
    rarest = lambda *keys: F.row_number().over(Window.partitionBy("item_id", *keys).orderBy("items", "at"))
    total = F.count("*").over(Window.partitionBy("item_id"))
    return (item_windows.join(items, "code").withColumn("block", block)
            .select("item_id", "code", rarest().alias("nth"), rarest("block").alias("nth_in_block"), total.alias("total"))
            .where((F.col("nth") <= F.col("total") - F.ceil(F.lit(min_share) * F.col("total")) + 1) | (F.col("nth_in_block") == 1))
            .select("item_id", "code").distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, min_run: int = MIN_RUN) -> DataFrame:
    """Benchmark items that documents hold: ``doc_id, item_id, share, same_values``.

    ``share`` is the part of the item's windows found in the document with its own or
    consistently replaced values.  Pairs below ``min_share`` are left out, unless ``min_run`` words
    of the item stand in the document in a row, as passages of long items do.  ``same_values``
    says whether numbers, units and names are the item's own wherever its windows were found.
    Items with equal text count as one, the smallest ``item_id``.  Items whose template has fewer
    than five words say too little to tell a changed copy; they match as a whole, with their own
    values.  Null and empty texts, and items of fewer than two words beside placeholders, match
    nothing; repeated documents with one id count as one.
    """
    items = benchmark.where("text is not null and item_id is not null").groupBy("text").agg(
        F.min("item_id").cast("long").alias("item_id"))
    item_windows = materialize(items.select("item_id", "text").transform(
        map_texts, _window_rows("item_id"), f"item_id long, {WINDOW_SCHEMA}"), "item-windows")
    known = _known_bits(item_windows)
    sizes = sorted(r["size"] for r in item_windows.select("size").distinct().collect())  # five at most
    doc_windows = materialize(
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
        .transform(map_texts, _window_rows("doc_id", known, sizes or [SHINGLE_WORDS]), f"doc_id long, {WINDOW_SCHEMA}"),
        "document-windows")
    pairs = (doc_windows.select("doc_id", "code").distinct()
             .join(_telling_windows(item_windows, min_share, min_run), "code").select("doc_id", "item_id").distinct())
    places = item_windows.groupBy("item_id").agg(F.sort_array(F.collect_list("at")).alias("item_ats"))
    right = item_windows.select("item_id", F.col("at").alias("item_at"), "code", F.col("slots").alias("item_slots"))
    same_or_long = (F.col("size") == SHINGLE_WORDS) | (F.col("slots") == F.col("item_slots"))
    hits = doc_windows.join(pairs, "doc_id").join(right, ["item_id", "code"]).where(same_or_long).select("doc_id", "item_id", F.struct(
        (F.col("at") - F.col("item_at")).alias("offset"), "item_at", "item_slots", "slots").alias("hit"))
    shared = hits.groupBy("doc_id", "item_id").agg(F.collect_set("hit").alias("hits")).join(places, "item_id")
    at = F.col("hits.item_at")
    enough = ((F.size(F.array_distinct(at)) >= min_share * F.size("item_ats"))
              | (F.array_max(at) - F.array_min(at) + SHINGLE_WORDS >= min_run))
    return shared.where(enough).transform(
        map_texts, _matches(min_share, min_run), "doc_id long, item_id long, share double, same_values boolean")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns and whatever their ids."""
    rows = with_row_key(docs)
    leaks = find_leaks(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), benchmark)
    leaked = materialize(leaks.select(F.col("doc_id").alias(ROW_KEY)).distinct(), "leaked")
    return join_small(rows, leaked, ROW_KEY, "left_anti", leaked.count()).select(*docs.columns)


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
