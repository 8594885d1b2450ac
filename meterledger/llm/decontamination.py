"""Finding benchmark items in a corpus, even with other numbers, names and units in them.

Texts become templates, in which such words are typed placeholders. Windows of the templates are
joined by hash. A window that matches with other slot values counts only if the values are replaced
consistently along the whole match, as they are in a re-parameterised question and are not in an
unrelated text of the same shape. Only built-in functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.llm.corpus import select_id_and_text, text_or_empty
from meterledger.sources.scratch import materialize_with_cleanup, materialize

NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"

# Numbers that are spelled out.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen""".split()
)

# Units of length, area, mass, volume, time and money: those with a regular plural, and the rest.
_UNIT_WORDS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
mile acre hectare milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre
cup pint quart gallon second minute hour day week month year cent dollar euro degree""".split()
UNITS = [
    *_UNIT_WORDS,
    *(f"{word}s" for word in _UNIT_WORDS),
    *"mm cm m km inch inches foot feet ft yd mi mg g kg oz lb lbs ml l gal".split(),
    *"sec min h hr hrs mph kph yen usd eur gbp $ € £ ¥ ° percent %".split(),
]

# Words that are written with a capital because they open a sentence, not because they are names.
SENTENCE_OPENERS = (
    """after all an and are as at before but by calculate can did do does each every
find for from given he her his how if in is it its let of on she so suppose that the their then
there these they this to was we what when where which while who why with you""".split()
)

_CAPITALISED_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_WORD_PATTERN = "|".join(
    [
        rf"{_CAPITALISED_PATTERN}(?: {_CAPITALISED_PATTERN}){{0,2}}",
        r"[\p{L}\p{M}]++",
        r"[0-9]++(?:[.,][0-9]++){0,8}",
        "[$€£¥°%]",
    ]
)

# Nothing is broadcast beyond this size, of which a window's word and a bare hash take so much.
BROADCAST_BYTES = 64 << 20
_BYTES_PER_WORD = 48
_BYTES_PER_HASH = 32


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    shortest_item: int = 5,
    min_coverage: float = 0.5,
    enough_words: int = 13,
    min_consistency: float = 0.9,
    broadcast_bytes: int = BROADCAST_BYTES,
    stock_uses: int = 16,
) -> DataFrame:
    """One row for each benchmark item (``item_id``, ``text``) that a document gives away.

    That takes matching windows over ``min_coverage`` of the item's words, or over ``enough_words``
    of them. The columns are ``doc_id``, ``item_id``, ``matched_words``, ``coverage`` and
    ``reparameterised``, which is true if some words matched only with other slot values.

    Case and punctuation are ignored. An item shorter than ``window`` is one window, and one of
    fewer than ``shortest_item`` words, which any text may hold by chance, matches nothing. A window
    that is mostly placeholders has to match word for word.

    A window that the items use ``stock_uses`` times or more, such as an instruction that opens
    them all, does not pair each of them with each document that has it. If such windows alone are
    too little of an item, they are looked up only where another window of it matched. This saves
    work and changes no result.

    Neither does ``broadcast_bytes``. The benchmark's windows are broadcast if they fit into it,
    else only their hashes, and if even those do not fit, the hashes of both sides are shuffled.
    Words leave their task only for windows that match.

    Null and empty texts match nothing. Rows that share a ``doc_id``, even a null one, are judged
    together, and so are rows that share an ``item_id``. An empty table gives an empty result.
    """

    def is_enough(words: Column) -> Column:
        return (words / F.col("item_length") >= min_coverage) | (words >= enough_words)

    items = materialize(_build_item_windows(benchmark, window, shortest_item))
    stock = materialize(_find_boilerplate_windows(items, stock_uses, is_enough))
    weight = F.octet_length(F.array_join("item_words", "")) + _BYTES_PER_WORD * F.col(
        "width"
    )
    widths, size, n_windows = items.agg(
        F.collect_set("width"), F.sum(weight), F.count("*")
    ).first()
    rows = select_id_and_text(documents)
    widths = sorted(widths) or [window]
    windows = _build_document_windows(rows, widths)
    hashes = items.select("window_hash").distinct()
    items_are_few = (size or 0) <= broadcast_bytes
    if n_windows * _BYTES_PER_HASH > broadcast_bytes:
        windows = _build_document_windows(
            _with_candidate_starts(rows, widths, hashes), widths, F.col("starts")
        )
    elif not items_are_few:
        windows = windows.join(F.broadcast(hashes), "window_hash", "left_semi")
    hits = _join_matching_windows(windows, items, stock, items_are_few)
    matches = _compute_coverage(_group_alignments(hits), min_consistency)
    best = F.max(F.struct("coverage", "verbatim", "matched_words")).alias("best")
    return (
        matches.filter(is_enough(F.col("matched_words")))
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select(
            "doc_id",
            "item_id",
            "best.matched_words",
            "best.coverage",
            (~F.col("best.verbatim")).alias("reparameterised"),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The same columns, without the documents that :func:`find_contamination` reports."""
    found = materialize_with_cleanup(
        lambda: find_contamination(documents, benchmark).select("doc_id")
    )
    return documents.join(
        found, documents["doc_id"].eqNullSafe(found["doc_id"]), "left_anti"
    )


def with_template(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``, in lower case, and by ``template``, with placeholders."""
    folded = F.replace(F.lower(F.array_join("written", "\t")), F.lit("ß"), F.lit("ss"))
    words = F.when(F.size("written") > 0, F.split(folded, "\t")).otherwise(
        F.col("written")
    )
    return (
        rows.withColumn(
            "written", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
        )
        .withColumn("words", words)
        .withColumn("template", F.zip_with("written", "words", _to_placeholder))
        .drop("text", "written")
    )


def _to_placeholder(written: Column, word: Column) -> Column:
    # Most words are plain, and these tests are ordered so that they learn it cheaply.
    is_name = (
        (written != word)
        & written.rlike(f"^{_CAPITALISED_PATTERN}")
        & ~word.isin(SENTENCE_OPENERS)
    )
    return (
        F.when(
            word.isin(UNITS + NUMBER_WORDS),
            F.when(word.isin(UNITS), UNIT).otherwise(NUMBER),
        )
        .when((word < "a") & word.rlike("^[0-9]"), NUMBER)
        .when(is_name, NAME)
        .otherwise(word)
    )


def _build_item_windows(
    benchmark: DataFrame, window: int, shortest_item: int
) -> DataFrame:
    # A copy that is all in one case shows no names, so each item is also indexed without them.
    spellings = F.array(text_or_empty(), F.lower(text_or_empty()))
    items = with_template(
        benchmark.select("item_id", F.explode(spellings).alias("text"))
    )
    length = F.size("words")
    width = F.col("width")
    start = F.col("item_start")
    return (
        items.distinct()
        .filter(length >= shortest_item)
        .withColumn("width", F.least(length, F.lit(window)))
        .withColumn("variant", F.xxhash64("words", "template"))
        .withColumn("item_start", F.explode(F.sequence(F.lit(0), length - width)))
        .withColumn("types", F.slice("template", start + 1, width))
        .select(
            F.xxhash64("types").alias("window_hash"),
            "item_id",
            "variant",
            length.alias("item_length"),
            "item_start",
            "width",
            "types",
            F.slice("words", start + 1, width).alias("item_words"),
        )
    )


def _build_document_windows(
    rows: DataFrame, widths: list[int], starts: Column | None = None
) -> DataFrame:
    """The windows of each width at these ``starts``, by default at every word."""
    start = F.col("start")
    # Hashing a window's words one by one gives the hash of their array without building it.
    hashes = [
        F.when(
            start + width <= F.size("template"),
            F.xxhash64(*(F.get("template", start + offset) for offset in range(width))),
        ).otherwise(0)
        for width in widths
    ]
    if starts is None:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size("template") - widths[0], F.lit(0))
        )
    return (
        with_template(rows)
        .withColumn("start", F.explode(starts))
        .withColumn("window_hash", F.explode(F.array(*hashes)))
        .select(
            "doc_id",
            "start",
            "window_hash",
            F.slice("words", start + 1, widths[-1]).alias("words"),
        )
    )


def _with_candidate_starts(
    rows: DataFrame, widths: list[int], hashes: DataFrame
) -> DataFrame:
    """The rows that have a window with one of the ``hashes``, and the ``starts`` of those."""
    # Unlike an id, this key is never null, and unlike a text it is not shared by many copies.
    key = F.xxhash64("doc_id", "text")
    windows = _build_document_windows(rows.withColumn("doc_id", key), widths)
    matching = windows.join(materialize(hashes), "window_hash", "left_semi")
    starts = (
        matching.groupBy("doc_id").agg(F.collect_set("start")).toDF("key", "starts")
    )
    return rows.withColumn("key", key).join(materialize(starts), "key")


def _find_boilerplate_windows(
    items: DataFrame, uses: int, is_enough: Callable[[Column], Column]
) -> DataFrame:
    """The much-used windows of those items that they alone cannot give away."""
    common = items.groupBy("window_hash").count().filter(F.col("count") >= uses)
    shared = items.join(common, "window_hash", "left_semi")
    covered = shared.groupBy("variant", "item_length").agg(
        _collect_array_union(_places()).alias("places")
    )
    return shared.join(
        covered.filter(~is_enough(F.size("places"))), "variant", "left_semi"
    )


def _join_matching_windows(
    windows: DataFrame, items: DataFrame, stock: DataFrame, items_are_few: bool
) -> DataFrame:
    """Equal windows of documents and items, for those that have more than ``stock`` in common."""

    def looked_up(index: DataFrame) -> DataFrame:
        return windows.join(
            F.broadcast(index) if items_are_few else index, "window_hash"
        )

    if stock.isEmpty():
        return looked_up(items)
    telling = items.join(stock, ["window_hash", "variant"], "left_anti")
    phrases = stock.select("window_hash").distinct()
    met = materialize(looked_up(telling.unionByName(phrases, allowMissingColumns=True)))
    direct = met.filter("variant IS NOT NULL")
    # Within a struct, a null id is equal to itself.
    document = F.struct("doc_id").alias("document")
    wanted = direct.select(document, "variant").distinct().join(stock, "variant")
    quoted = met.filter("variant IS NULL").select(document, *windows.columns)
    return direct.unionByName(
        quoted.join(wanted, ["document", "window_hash"]).drop("document")
    )


def _group_alignments(hits: DataFrame) -> DataFrame:
    """The windows that put an item at the same place in a document, taken together."""
    words = F.slice("words", 1, F.col("width"))
    columns = (
        F.col("types").alias("type"),
        F.col("item_words").alias("was"),
        words.alias("now"),
    )
    slots = F.filter(
        F.arrays_zip(*columns), lambda word: word.type.isin(NAME, NUMBER, UNIT)
    )
    places = _places()
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    # A name at either end of a copied item may have run together with a capitalised neighbour.
    is_verbatim = _to_padded_text(words).contains(_to_padded_text(F.col("item_words")))
    return (
        hits.withColumns({"slots": slots, "is_verbatim": is_verbatim})
        .filter(F.col("is_verbatim") | (2 * F.size("slots") <= F.col("width")))
        .groupBy("doc_id", "item_id", "variant", "item_length", shift)
        .agg(
            _collect_array_union(F.col("slots")).alias("slots"),
            _collect_array_union(places).alias("places"),
            _collect_array_union(F.when(F.col("is_verbatim"), places)).alias(
                "verbatim_places"
            ),
        )
    )


def _compute_coverage(alignments: DataFrame, min_consistency: float) -> DataFrame:
    """How much of an item its alignments cover; of an inconsistent one, only literal windows do."""
    slots = F.col("slots")
    names = F.filter(slots, lambda slot: slot.type == NAME)
    split_values = F.size(slots) - F.size(F.array_distinct(slots["was"]))
    merged_names = F.size(names) - F.size(F.array_distinct(names["now"]))
    agreeing = F.size(slots) - split_values - merged_names
    places = F.when(agreeing >= min_consistency * F.size(slots), F.col("places"))
    return (
        alignments.groupBy("doc_id", "item_id", "variant", "item_length")
        .agg(
            F.size(
                _collect_array_union(places.otherwise(F.col("verbatim_places")))
            ).alias("matched_words"),
            F.size(_collect_array_union(F.col("verbatim_places"))).alias(
                "verbatim_words"
            ),
        )
        .withColumn("coverage", F.col("matched_words") / F.col("item_length"))
        .withColumn("verbatim", F.col("verbatim_words") == F.col("matched_words"))
    )


def _places() -> Column:
    return F.sequence("item_start", F.col("item_start") + F.col("width") - 1)


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _to_padded_text(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
