"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Items and documents are normalised to templates, in which those tokens become typed placeholders
(slots). Sliding windows over the templates are joined by hash. Windows that align a document with
an item at the same offset count as a match if they fill the item's slots consistently.

A slot-only window would match any table of numbers, so it establishes an alignment only if it is
verbatim. Otherwise it counts only where it extends a matching window that contains a literal word.

A window, such as a boilerplate instruction, may appear in many items and many documents. Documents
with the same matching windows are therefore deduplicated before the join with the items.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.llm.rows import TEXT_KEY, pack_documents, unpack_rows, join_results
from odograph.operators.joins import lookup_join
from odograph.sources.scratch import Checkpoint, save

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Common units of length, weight, volume, time and money.
UNIT_WORDS = """
    mm cm m km metre metres meter meters kilometres kilometers
    inch inches foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces pound pounds lb lbs ton tons
    ml litre litres liter liters gallon gallons cup cups
    seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ dollar dollars euro euros cent cents % percent
""".split()

# Scripts written without spaces between words, plus Japanese marks that belong to no single script.
_UNSPACED_SCRIPTS = """
    Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar
    Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese
""".split()
_UNSPACED_CHARS = (
    "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS) + "ーｰﾞﾟ〆"
)
# No unspaced script precedes Thai in Unicode, so most letters can skip the script lookup.
_SPACED_CHAR_CLASS = rf"[\x00-\u0dff[^{_UNSPACED_CHARS}]]"
# Matches a word, one letter of an unspaced script, a number, or a currency or percent sign next to
# a number. Other punctuation is ignored.
_TOKEN_PATTERN = (
    rf"[\p{{L}}&&{_SPACED_CHAR_CLASS}][\p{{L}}\p{{M}}&&{_SPACED_CHAR_CLASS}]*+|\p{{L}}\p{{M}}*+"
    r"|\d++(?:[.,]\d++){0,8}|[$€£¥](?=\d)|(?<=\d)%"
)
_CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"
# If an alignment leaves fewer of the item's words unchanged, only its verbatim windows count.
_MIN_LITERAL_WORDS = 3
# Identifies one case variant of an item: original or lowercased.
_ITEM_TEMPLATE_KEY = ("item_id", "item_hash", "template_hash")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_tokens: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 5,
    min_item_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` to every row, replacing any columns with those names.

    ``benchmark`` has ``item_id`` and ``text``. An item has leaked into a document if matching
    windows cover ``min_tokens`` of its tokens, or all of a shorter item. Each leak lists the
    ``item_id``, its ``n_tokens``, how many are ``matched``, and whether any slot was ``altered``.

    Slots are filled consistently if equal values in the item map to equal values in the document
    and distinct names stay distinct. Any capitalised word is treated as a name. Punctuation is
    ignored, and fully lowercased or uppercased items still match. An altered copy must retain at
    least three of the item's non-numeric words, which need not be adjacent.

    In scripts without spaces, such as Chinese, Japanese and Thai, each letter is a token. Items
    shorter than ``min_item_tokens`` only match verbatim. They are skipped if their tokens also total
    fewer than ``min_item_chars`` characters, since such short items can match by chance.

    Null and empty texts match nothing. Long texts are searched in full. Duplicate rows get identical
    results and do not inflate each other's counts. Rows with a null id are checked like any other.
    """
    # The id is only used to join results back to their text, so any fill value works.
    texts = pack_documents(docs, id_col, text_col).fillna({"id": 0})
    case_variants = F.array_distinct(F.array("text", F.lower("text")))
    items = _with_templates(
        benchmark.select("item_id", F.explode(case_variants).alias("text")).distinct()
    )
    items = items.withColumns(
        {"item_hash": F.xxhash64("tokens"), "n_tokens": F.size("tokens")}
    )
    items = items.withColumn("template_hash", F.xxhash64("template"))
    has_min_tokens = F.col("n_tokens") >= min_item_tokens
    has_min_chars = F.length(F.array_join("tokens", "")) >= min_item_chars
    width = F.when(
        has_min_tokens | has_min_chars, F.least("n_tokens", F.lit(window_tokens))
    )
    has_literal = F.exists("shape", lambda token: ~token.isin(NUMBER, NAME, UNIT))
    item_windows = _explode_windows(items, [width]).withColumn(
        "telling", has_literal & has_min_tokens
    )
    index_cols = [
        *_ITEM_TEMPLATE_KEY,
        "n_tokens",
        "window",
        "telling",
        "at",
        "values",
        "shape",
    ]
    item_index = save(
        item_windows.select(*index_cols, _match_key()),
        widths=F.collect_set(F.size("shape")),
        untelling=F.count_if(~F.col("telling")),
    )

    widths = [F.lit(width) for width in item_index.metrics["widths"] or [window_tokens]]
    doc_matches = save(
        _find_matching_windows(
            _explode_windows(_with_templates(texts), widths), item_index
        )
    )
    distinct_matches = doc_matches.rows.drop(*TEXT_KEY).distinct()
    hits = lookup_join(distinct_matches.drop("window"), item_index, ["key"])
    if item_index.metrics["untelling"]:
        hits = hits.unionByName(_extend_matches(hits, distinct_matches, item_index))
    leaks = save(_leaks(hits, min_tokens))
    candidate_docs = doc_matches.rows.select(*TEXT_KEY, "evidence").distinct()
    doc_leaks = save(lookup_join(candidate_docs, leaks, ["evidence"]).drop("evidence"))
    for checkpoint in (item_index, doc_matches, leaks):
        checkpoint.free()
    return unpack_rows(
        join_results(texts, doc_leaks),
        contaminated=F.isnotnull("leaks"),
        leaks=F.coalesce("leaks", F.array()),
    )


def _with_templates(texts: DataFrame) -> DataFrame:
    """Add the lowercased ``tokens`` of ``text`` and their ``template`` with typed placeholders."""

    def to_template_token(raw_token: Column, token: Column) -> Column:
        return (
            F.when(
                F.ascii(token).between(ord("0"), ord("9")) | token.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(token.isin(UNIT_WORDS), UNIT)
            .when((raw_token != token) & raw_token.rlike(_CAPITALISED_PATTERN), NAME)
            .otherwise(token)
        )

    return (
        texts.withColumn(
            "written", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("tokens", F.transform("written", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("written", "tokens", to_template_token))
    )


def _explode_windows(templates: DataFrame, widths: Sequence[Column]) -> DataFrame:
    """Return one row per sliding window, with its position ``at``, ``values``, ``shape`` and hash."""
    last_start = F.size("template") - F.col("width") + 1
    starts = F.when(
        (F.col("width") > 0) & (last_start > 0), F.sequence(F.lit(1), last_start)
    )
    return (
        templates.withColumn(
            "hashes", F.transform("template", lambda token: F.xxhash64(token))
        )
        .withColumn("width", F.explode(F.array(*widths)))
        .withColumn("at", F.explode(starts))
        .withColumns(
            {
                "window": F.xxhash64(F.slice("hashes", "at", "width")),
                "values": F.slice("tokens", "at", "width"),
                "shape": F.slice("template", "at", "width"),
            }
        )
    )


def _match_key() -> Column:
    """Build a window's join key: its shape, plus its values unless it is distinctive (``telling``)."""
    return F.xxhash64("window", F.when(~F.col("telling"), F.col("values"))).alias("key")


def _find_matching_windows(windows: DataFrame, item_index: Checkpoint) -> DataFrame:
    """Return each matching document window once, regardless of how many items it matches.

    Windows that are neither distinctive (``telling``) nor verbatim are kept only in a contiguous
    run with a distinctive one. ``doc_at`` is the offset from the text's first matching window, and
    ``evidence`` is a 128-bit digest of all of them, so texts with equal digests have the same leaks.
    """
    shapes = item_index.rows.select("window", "telling").distinct()
    candidates = lookup_join(
        windows.select(*TEXT_KEY, "window", "at", "values"), shapes, ["window"]
    )
    keyed = candidates.select("*", _match_key()).withColumnRenamed(
        "values", "doc_values"
    )
    item_keys = item_index.rows.select("key", F.lit(True).alias("aligns")).distinct()
    matches = lookup_join(keyed, item_keys, ["key"], "left").distinct()

    by_text = Window.partitionBy(*TEXT_KEY)
    width = F.size("doc_values")
    runs = matches.withColumn(
        "run", F.col("at") - F.dense_rank().over(by_text.orderBy(width, "at"))
    )
    has_anchor = F.bool_or("telling").over(Window.partitionBy(*TEXT_KEY, width, "run"))
    matches = runs.withColumn("usable", F.coalesce("aligns", has_anchor)).filter(
        "usable"
    )

    columns = ["key", "window", "doc_at", "doc_values"]
    digest_parts = (
        F.bit_xor(F.xxhash64(F.lit(salt), *columns)).over(by_text) for salt in (0, 1)
    )
    with_offsets = matches.withColumn("doc_at", F.col("at") - F.min("at").over(by_text))
    return with_offsets.select(
        *TEXT_KEY, F.array(*digest_parts).alias("evidence"), *columns
    )


def _extend_matches(
    hits: DataFrame, distinct_matches: DataFrame, item_index: Checkpoint
) -> DataFrame:
    """Return hits for slot-only windows that contiguously extend a distinctive hit on either side."""
    ordered_by = Window.partitionBy(*_ITEM_TEMPLATE_KEY).orderBy
    anchor_pos = F.when(F.col("telling"), F.col("at"))
    nearest_anchors = F.max(anchor_pos).over(ordered_by("at")), F.min(anchor_pos).over(
        ordered_by(F.desc("at"))
    )
    slot_windows = item_index.rows.withColumn(
        "anchor", F.array(*nearest_anchors)
    ).filter(~F.col("telling"))
    slot_windows = slot_windows.withColumn(
        "anchor", F.explode(F.array_compact("anchor"))
    )

    offset = (F.col("doc_at") - F.col("at")).alias("shift")
    anchors = hits.select(
        "evidence", *_ITEM_TEMPLATE_KEY, F.col("at").alias("anchor"), offset
    )
    candidates = lookup_join(anchors, slot_windows, [*_ITEM_TEMPLATE_KEY, "anchor"])
    candidates = candidates.withColumn("doc_at", F.col("at") + F.col("shift"))
    matches = lookup_join(
        candidates, distinct_matches.drop("key"), ["evidence", "window", "doc_at"]
    )

    anchor_offset = F.col("at") - F.col("anchor")
    by_distance = Window.partitionBy(*anchors.columns, anchor_offset > 0).orderBy(
        F.abs(anchor_offset)
    )
    is_contiguous = F.dense_rank().over(by_distance) == F.abs(anchor_offset)
    return (
        matches.withColumn("unbroken", is_contiguous)
        .filter("unbroken")
        .select(*hits.columns)
    )


def _leaks(hits: DataFrame, min_tokens: int) -> DataFrame:
    """Aggregate matching window pairs into a list of ``leaks`` per ``evidence`` digest."""

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    aligned_tokens = F.arrays_zip("shape", "values", "doc_values")
    slots = F.filter(
        aligned_tokens, lambda token: token["shape"].isin(NUMBER, NAME, UNIT)
    )
    positions = F.sequence("at", F.col("at") + F.size("shape") - 1)
    is_verbatim = F.col("values") == F.col("doc_values")

    def is_unchanged_word(position: Column, i: Column) -> Column:
        return (F.get("values", i) == F.get("doc_values", i)) & (
            F.get("shape", i) != NUMBER
        )

    group_cols = ["evidence", "item_id", "n_tokens"]
    alignments = hits.groupBy(
        *group_cols, "item_hash", F.col("doc_at") - F.col("at")
    ).agg(
        collect_union(slots).alias("slots"),
        collect_union(positions).alias("places"),
        collect_union(F.when(is_verbatim, positions)).alias("verbatim_places"),
        F.size(collect_union(F.filter(positions, is_unchanged_word))).alias(
            "kept_words"
        ),
    )
    name_slots = F.filter("slots", lambda slot: slot["shape"] == NAME)
    is_consistent = all_distinct(F.col("slots")["values"]) & all_distinct(
        name_slots["doc_values"]
    )
    is_copy = is_consistent & (F.col("kept_words") >= _MIN_LITERAL_WORDS)
    matched_positions = F.when(is_copy, F.col("places")).otherwise(
        F.col("verbatim_places")
    )
    is_altered = F.exists("slots", lambda slot: slot["values"] != slot["doc_values"])
    coverage = alignments.groupBy(*group_cols).agg(
        F.size(collect_union(matched_positions)).alias("matched"),
        F.bool_or(is_copy & is_altered).alias("altered"),
    )

    leaked = coverage.filter(F.col("matched") >= F.least("n_tokens", F.lit(min_tokens)))
    leak = F.struct("item_id", "n_tokens", "matched", "altered")
    return leaked.groupBy("evidence").agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )
