"""Finding benchmark questions in a corpus, also with other numbers, names and units.

Texts are turned into templates: numbers, units of measure and names become placeholders of
their type, other words lose case and outer punctuation. Placeholders of one type in a row are
one, so "Mary Ann" stands where "Alice" did. Windows of consecutive template words are joined by
hash between documents and benchmark items, and all windows of an item that a document holds are
judged together. A window counts if its slots are consistent: two slots filled alike in the question are
filled alike in the document, and two filled differently differ there too. Windows of the words
themselves are joined beside the templates, so a verbatim copy is found however many numbers,
names and units it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.llm.staging import stage
from reeltrack.llm.words import Memo, look_up, text_groups, window_places, windows

#: Words that count as numbers and as units of measure, in English, German, French and Spanish.
NUMBERS = frozenset("""one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
zwei drei vier fünf sechs sieben acht neun zehn elf zwölf zwanzig dreißig vierzig fünfzig sechzig siebzig achtzig neunzig hundert tausend
deux trois quatre cinq sept huit neuf dix onze douze treize quatorze quinze seize vingt trente quarante cinquante soixante cent mille
dos tres cuatro cinco seis siete ocho nueve diez once doce trece catorce quince veinte treinta cuarenta cincuenta cien mil""".split())
UNITS = frozenset("""mm cm m km inch inches ft foot feet yd yard yards mile miles mg g kg lb lbs pound pounds oz ounce ounces
ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months
year years dollar dollars cent cents euro euros percent degree degrees mph kmh watt watts volt volts
meter kilometer gramm kilogramm sekunde sekunden minuten stunde stunden tag tage tagen woche wochen monat monate jahr jahre prozent
mètre mètres kilomètre kilomètres gramme grammes seconde secondes heure heures jour jours semaine semaines mois année années
metro metros kilómetro kilómetros gramo gramos segundo segundos minuto minutos hora horas día días semana semanas mes meses año años""".split())
#: Words that open sentences and are no names, in the same languages.
OPENERS = frozenset("""a an and are at but by can did do does each every find for from given had has have he her his how if in is it its
my of on our she some that the their then there these they this to was we were what when where which who whose why will with you
der die das den dem ein eine einen er sie es wir ihr was wann warum welche welcher welches wenn wer wie wo wieviel und im am bei auf mit von zu
le la les un une des il elle ils elles nous vous que quel quelle quels quelles qui quand où comment combien si et en dans sur avec de du
el los las una uno unos unas ella ellos qué cuál cuáles quién cuándo dónde cómo cuánto cuántos cuántas y con del al se""".split())
# Kinds of words, in the two lowest bits of a word's number; the third tells that a sentence ends.
PLAIN, NUMBER, UNIT, NAME = range(4)
_ENDS = 4
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*\D{0,3}")
_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 26
#: Words besides placeholders that one window needs to be looked up, and that an item shorter than a window needs.
LEAST_IN_WINDOW, LEAST_IN_SHORT_ITEM = 4, 6


def _word(word: bytes) -> int:
    text = word.decode()
    bare = text.strip(".,;:!?¿¡\"'`()[]{}<>|*#&%$") or text
    lower = bare.lower()
    kind = (NUMBER if _NUMBER.fullmatch(bare) or NUMBERS.issuperset(lower.split("-")) else UNIT if lower in UNITS
            else NAME if len(bare) > 1 and bare[0].isupper() and bare[1:].islower() and lower not in OPENERS else PLAIN)
    ends = _ENDS if text.endswith((".", "!", "?", ":")) else 0
    return (xxhash.xxh3_64_intdigest(lower) >> 3 << 3) | ends | kind


def _readings(texts: list[bytes], memo: Memo) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All texts as they are and as templates. Of each: whether it is the template, the numbers of its
    words, which of them are slots, the numbers of what fills them, and the words of each text.

    The last word of a row of placeholders stands for all: a heading before a name changes nothing.
    """
    words, counts = look_up(texts, memo)
    own, kind, text = words >> np.uint64(3), words & np.uint64(3), np.repeat(np.arange(len(counts)), counts)
    yield False, own, np.zeros(len(own), bool), own, counts
    joins = (kind[:-1] == kind[1:]) & (kind[1:] != PLAIN) & (text[:-1] == text[1:]) & ((words[:-1] & np.uint64(_ENDS)) == 0)
    kept = np.r_[~joins, np.ones(min(1, len(words)), bool)]
    own, kind = own[kept], kind[kept]
    yield True, np.where(kind == PLAIN, own, kind), kind != PLAIN, own, np.bincount(text[kept], minlength=len(counts))


def _pattern(own: np.ndarray, slot: np.ndarray) -> int:
    """Which slots of a window are filled alike."""
    filled = own[slot].tolist()
    return xxhash.xxh3_64_intdigest(bytes(filled.index(v) for v in filled)) >> 1 if filled else 0


def _windows(df: DataFrame, key: str, longest: int, widths: list[tuple[bool, int]], cells=None) -> DataFrame:
    """key, place, width, hash, pattern and plain words (as bits) of the windows in both readings. Without ``cells``, texts
    shorter than ``longest`` words are one window; otherwise only windows whose cell is marked are
    returned. The pattern of a window of exact words is -1."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, marked = Memo(_word), cells.value if cells else None
        for keys, texts in text_groups(batches, key, group_bytes=1 << 20):
            for typed, values, slot, own, counts in _readings(texts, memo):
                total = np.r_[0, np.cumsum(~slot)]
                for width in (w for t, w in widths if t == typed):
                    at, text, place = window_places(counts, width)
                    hashes = windows(values, width, _BASE)[at] + np.uint64(width)
                    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
                    keep = np.ones(len(at), bool)
                    if typed:
                        keep = total[at + width] - total[at] >= (LEAST_IN_WINDOW if width == longest else LEAST_IN_SHORT_ITEM)
                    if marked is not None:
                        cell = (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
                        keep &= (marked[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
                    elif width < longest:
                        keep &= counts[text] == width
                    at = at[keep]
                    plain = sum(((~slot[at + j]).astype(np.int64) << j for j in range(width)), np.zeros(len(at), np.int64))
                    patterns = [_pattern(own[a : a + width], slot[a : a + width]) if typed else -1 for a in at.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([keys[t] for t in text[keep].tolist()], pa.int64()), pa.array(place[keep], pa.int64()), pa.array(np.full(len(at), width)),
                         pa.array(hashes[keep].view(np.int64)), pa.array(patterns, pa.int64()), pa.array(plain)],
                        [key, "place", "width", "window", "pattern", "plain"])

    return df.select(F.col(key).cast("long").alias(key), "text").mapInArrow(
        each, f"{key} long, place long, width long, window long, pattern long, plain long")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 13, least_plain: int = 8) -> DataFrame:
    """doc_id, item_id and n_windows for every document (``doc_id``, ``text``) that holds part of
    a benchmark item (``item_id``, ``text``). ``n_windows`` counts the item's windows of ``width``
    words that the document holds, as they are or as templates, whichever are more.

    One window with the same words, apart from case and outer punctuation, is enough. Windows
    that agree as templates must together cover ``least_plain`` words of the item that are no placeholders,
    as fewer can't be told from chance. An item shorter than ``width`` is one window of its own:
    its words are found whatever their number, so an item of one word wherever that word stands,
    and its template needs six words that are no placeholders. Null and empty texts match
    nothing, and rows without an id are left out.
    """
    sc = docs.sparkSession.sparkContext
    every = [(typed, w) for typed in (False, True) for w in range(width, 0, -1)]
    asked = stage(_windows(benchmark.where("item_id is not null"), "item_id", width, every).distinct(), "benchmark-windows")
    cell = F.shiftrightunsigned("window", 64 - _FILTER_BITS)
    marked = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    bytes_ = asked.groupBy(F.shiftright(cell, 3).alias("byte")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), cell.bitwiseAND(F.lit(7)).cast("int"))).alias("bits"))
    for row in bytes_.toLocalIterator():  # at most one row for each of the filter's 8 million bytes
        marked[row.byte] = row.bits
    # Documents are asked for the lengths that occur. The filter's size is fixed, so it may be broadcast.
    used = [tuple(r) for r in asked.select(F.col("pattern") >= 0, "width").distinct().collect()]
    found = _windows(docs.where("doc_id is not null"), "doc_id", width, used, sc.broadcast(marked))
    # An item's window counts once a document, however often it is found.
    places = F.transform(F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.getbit("plain", i) == 1), lambda i: F.col("place") + i)
    known = asked.select("item_id", "place", "window", "pattern", (F.col("width") < width).alias("whole"), places.alias("places"))
    typed = F.col("pattern") >= 0
    met = (found.select("doc_id", "window", "pattern").distinct().join(known, ["window", "pattern"]).groupBy("doc_id", "item_id")
           .agg(F.collect_set(F.when(~typed, F.col("place"))).alias("exact"), F.collect_set(F.when(typed, F.struct("place", "places"))).alias("typed"),
                F.bool_or("whole").alias("whole")))
    enough = F.size(F.array_distinct(F.flatten("typed.places"))) >= least_plain
    return met.where((F.size("exact") > 0) | F.col("whole") | enough).select(
        "doc_id", "item_id", F.greatest(F.size("exact"), F.size("typed")).cast("long").alias("n_windows"))
