"""Detect benchmark contamination, including variants with different numbers, names or units.

Documents and benchmark items are normalised to templates: "Ann walks 3 km" and "Bob walks 12 miles"
both become ``<name> walks <number> <unit>``. Sliding windows over the templates are hash-joined.
Matches that align a document with an item are then validated together: a true variant substitutes
each of the item's values consistently and maps distinct names to distinct names.

Only Spark's built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.support.documents import (
    IDENTITY_COLUMNS,
    annotate,
    positions,
    select_texts,
)
from salesmart.llm.support.staging import broadcast_if_small, staging_conf
from salesmart.runtime.scratch import materialize, materialize_and_clean_up

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ cent cents dollar dollars euro euros
    % percent degree degrees
""".split()

# Common English sentence starters, which are capitalised but are not names.
SENTENCE_STARTERS = """
    the an this that these those there it he she we you they his her their each every all some
    what which who whom whose when where why how if then but and or so as after before while
    in on at by for from of to with is are was were do does did can could will would should
    find let given suppose compute calculate solve
""".split()

_TOKEN_PATTERN = r"\p{L}++[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++)*+|[%\p{Sc}]"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_overlap: int = 13,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item (``item_id``, ``text``) or a variant of one.

    An item matches when windows of ``window`` tokens, all at the same offset, cover ``min_overlap``
    of its tokens or the entire item, with consistent slot values. An item shorter than ``window``
    is a single window. Punctuation, whitespace and conversion to all upper or all lower case are
    ignored.

    Adds ``contaminated``; the sorted ``item_ids``; ``matched_tokens``, the largest overlap with any
    one item; and ``reparameterised``, true if some item matched only with substituted values.

    A dense window, in which over two thirds of the tokens are slots, would match any list of
    numbers or names. It only counts if its values equal the item's, or if a non-dense window
    matches at the same offset.

    Null and empty texts are never flagged. Items with fewer than ``min_item_tokens`` tokens are too
    short to indicate contamination and are ignored. An item with a null id still flags documents
    but is omitted from ``item_ids``.
    """
    spark = docs.sparkSession
    corpus = select_texts(docs)

    def find_matches() -> DataFrame:
        item_windows = materialize(
            _build_benchmark_windows(benchmark, window, min_item_tokens), "item_windows"
        )
        widths = F.lit(
            sorted(item_windows.agg(F.collect_set("width")).first()[0] or [window])
        )
        doc_windows = _build_text_windows(corpus, widths).select(
            *IDENTITY_COLUMNS, "key", "start", "values"
        )
        hits = materialize(
            doc_windows.join(broadcast_if_small(item_windows), "key"), "window_hits"
        )
        extended_hits = hits.unionByName(
            _match_dense_variants(corpus, item_windows, hits, widths)
        )
        # Also validate the original hits alone, so nearby dense windows cannot invalidate a match.
        alignments = _find_valid_alignments(hits, min_overlap).union(
            _find_valid_alignments(extended_hits, min_overlap)
        )
        return _aggregate_by_document(alignments)

    with staging_conf(spark):
        matches = broadcast_if_small(
            materialize_and_clean_up(spark, find_matches, "contamination")
        )
    return annotate(
        docs,
        matches,
        contaminated=F.isnotnull("matched_tokens"),
        item_ids=F.coalesce("item_ids", F.array()),
        matched_tokens=F.zeroifnull("matched_tokens"),
        reparameterised=F.coalesce("reparameterised", F.lit(False)),
    )


def _tokenize(text_column: str) -> Column:
    return F.regexp_extract_all(text_column, F.lit(_TOKEN_PATTERN), 0)


def _with_template(df: DataFrame) -> DataFrame:
    """Add ``template``: the lowercased ``tokens``, with placeholders for numbers, names and units."""

    def normalise_token(token: Column, lowered: Column) -> Column:
        # The range check short-circuits the much slower regex for most words.
        is_numeral = ~lowered.between("a", "zzz") & token.rlike(r"^\p{N}")
        return (
            F.when(is_numeral | lowered.isin(NUMBER_WORDS), NUMBER)
            .when(lowered.isin(UNITS), UNIT)
            .when((token == lowered) | lowered.isin(SENTENCE_STARTERS), lowered)
            .when(token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
            .otherwise(lowered)
        )

    lowered = F.transform("tokens", lambda token: F.lower(token))
    return df.withColumn("template", F.zip_with("tokens", lowered, normalise_token))


def _build_windows(df: DataFrame, widths: Column) -> DataFrame:
    """Return one row per sliding window of each width, with its ``key``, ``slots`` and ``values``.

    The join key is ``shape``, a hash of the template. For ``dense`` windows (mostly slots), it is a
    hash of the lowercased tokens instead.
    """
    starts = positions(F.size("tokens") - F.col("width") + 1)
    slot_count = F.size(F.array_remove(F.slice("is_slot", "start", "width"), False))
    literal_hash = F.xxhash64(F.lower(F.concat_ws(" ", "values")))
    return (
        df.withColumn("hashes", F.transform("template", lambda slot: F.xxhash64(slot)))
        .withColumn(
            "is_slot",
            F.transform("template", lambda slot: slot.isin(NUMBER, NAME, UNIT)),
        )
        .withColumn("width", F.explode_outer(widths))
        .withColumn("start", F.explode_outer(starts))
        .filter(F.isnotnull("start"))
        .withColumn("slots", F.slice("template", "start", "width"))
        .withColumn("values", F.slice("tokens", "start", "width"))
        .withColumn("shape", F.xxhash64(F.slice("hashes", "start", "width")))
        .withColumn("dense", 3 * slot_count > 2 * F.col("width"))
        .withColumn(
            "key", F.when(F.col("dense"), literal_hash).otherwise(F.col("shape"))
        )
    )


def _build_text_windows(df: DataFrame, widths: Column) -> DataFrame:
    return _build_windows(
        _with_template(df.withColumn("tokens", _tokenize("text"))), widths
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_item_tokens: int
) -> DataFrame:
    # Names are undetectable in all-lowercase or all-uppercase text, so index those variants too.
    case_variants = F.array_distinct(F.array("text", F.lower("text"), F.upper("text")))
    items = (
        benchmark.select("item_id", F.explode(case_variants).alias("text"))
        .select(
            "item_id",
            F.xxhash64("text").alias("spelling"),
            _tokenize("text").alias("tokens"),
        )
        .filter(F.size("tokens") >= min_item_tokens)
    )
    return (
        _build_windows(
            _with_template(items), F.array(F.least(F.size("tokens"), F.lit(window)))
        )
        .select(
            "key",
            "shape",
            "dense",
            "item_id",
            "spelling",
            "width",
            "slots",
            F.size("tokens").alias("item_tokens"),
            F.col("start").alias("item_start"),
            F.col("values").alias("item_values"),
        )
        .distinct()
    )


def _match_dense_variants(
    corpus: DataFrame, item_windows: DataFrame, hits: DataFrame, widths: Column
) -> DataFrame:
    """Match dense windows by template hash, only at offsets anchored by a non-dense match."""
    offset = (F.col("start") - F.col("item_start")).alias("shift")
    anchors = (
        hits.filter(~F.col("dense"))
        .select(*IDENTITY_COLUMNS, "spelling", offset)
        .distinct()
    )
    candidates = anchors.join(
        broadcast_if_small(item_windows.filter("dense")), "spelling"
    )
    candidates = candidates.withColumn(
        "start", F.col("item_start") + F.col("shift")
    ).drop("shift")
    candidates = materialize(candidates, "dense_windows")
    candidate_docs = corpus.join(
        broadcast_if_small(candidates.select("text_hash").distinct()),
        "text_hash",
        "semi",
    )
    doc_windows = _build_text_windows(
        candidate_docs.select("text_hash", "text").distinct(), widths
    )
    join_keys = ["text_hash", "start", "shape"]
    return candidates.join(
        doc_windows.filter("dense").select(*join_keys, "values"), join_keys
    )


def _find_valid_alignments(hits: DataFrame, min_overlap: int) -> DataFrame:
    """Return the item-document alignments with enough overlap and consistent slot bindings.

    The set of tokens collected per alignment is bounded by the item's length.
    """
    aligned = hits.select(
        *IDENTITY_COLUMNS,
        "item_id",
        "spelling",
        "item_tokens",
        "item_start",
        (F.col("start") - F.col("item_start")).alias("shift"),
        F.posexplode(F.arrays_zip("slots", "item_values", "values")).alias(
            "index", "token"
        ),
    )
    binding = F.struct(
        F.col("token.slots").alias("kind"),
        F.lower("token.item_values").alias("old"),
        F.lower("token.values").alias("new"),
    )
    is_slot = F.col("token.slots").isin(NUMBER, NAME, UNIT)
    bindings = F.col("bindings")
    name_bindings = F.filter(bindings, lambda b: b.kind == NAME)
    return (
        aligned.groupBy(
            *IDENTITY_COLUMNS, "item_id", "spelling", "item_tokens", "shift"
        )
        .agg(
            F.size(F.collect_set(F.col("item_start") + F.col("index"))).alias(
                "matched_tokens"
            ),
            F.collect_set(F.when(is_slot, binding)).alias("bindings"),
        )
        .filter(F.col("matched_tokens") >= F.least("item_tokens", F.lit(min_overlap)))
        .filter(_all_distinct(bindings.old) & _all_distinct(name_bindings.new))
        .withColumn("changed", F.exists(bindings, lambda b: b.old != b.new))
    )


def _all_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)


def _aggregate_by_document(alignments: DataFrame) -> DataFrame:
    max_overlap = F.max("matched_tokens").alias("matched_tokens")
    return (
        alignments.groupBy(*IDENTITY_COLUMNS, "item_id")
        .agg(max_overlap, F.every("changed").alias("changed"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            max_overlap,
            F.some("changed").alias("reparameterised"),
        )
    )
