"""Finding benchmark questions in a corpus, even with other numbers, names or units.

Texts become templates in which those three kinds of token are typed placeholders, called slots.
Windows of the templates are joined by hash. Windows that match at one offset form an alignment,
which counts only if its slots were refilled consistently: where the question repeats a value the
document repeats one too, and different names stay different. Only built-in functions are used.

Windows are joined by the hash of their lower-cased tokens too, which finds every literal copy. A
window of little else than slots would fit any list of figures, so its template counts only where it
extends an alignment that has an anchor: a window with enough other words.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import deduplicate_by_id, with_ids, without_ids
from holdfast.operators.joins import KeyFilter, salted_join
from holdfast.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

# Units of length, mass, volume, time, money and proportion. Those that are also common function
# words, such as "in" and "a", are left out.
UNITS = """
    mm cm m km ft yd mi millimeter millimeters centimeter centimeters meter meters metre metres
    kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles mph kph
    mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes
    ml l liter liters litre litres gallon gallons pint pints quart quarts cup cups
    ms sec min hr hrs second seconds minute minutes hour hours day days week weeks month months
    year years $ € £ ¥ usd eur gbp dollar dollars euro euros cent cents yen rupee rupees
    % percent degree degrees celsius fahrenheit kelvin
""".split()

_TOKEN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++){0,8}|[$€£¥%]"
_CAPITALISED = r"^\p{Lu}.*\p{Ll}"
_NUMBER, _NAME, _UNIT = 1, 2, 3
_WINDOW_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class MatchRules:
    """When a document holds a benchmark item.

    Attributes:
        window: Tokens per window. A shorter item matches only whole and literally.
        min_literals: Words other than slots that an anchor needs, so lists of other figures don't
            match. An item with fewer tokens than this is no evidence, and never matches.
        min_consistency: The share of an alignment's slots that must be refilled consistently.
        min_tokens, min_coverage: An item is held if alignments cover this many of its tokens, or
            this share of them.
    """

    window: int = 8
    min_literals: int = 3
    min_consistency: float = 0.9
    min_tokens: int = 13
    min_coverage: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """One row for each document and each item of ``benchmark`` (``item_id``, ``text``) it holds.

    Returns ``doc_id``, ``item_id``, ``n_tokens`` of the item that are covered, their share as
    ``coverage``, and ``n_changed_slots``, which is 0 for a literal copy. Punctuation and spacing
    are ignored, and so is the case of a literal copy. Null and empty texts hold and match nothing,
    items without an id count under a null id, and repeated items count once. Document ids are
    taken as in ``one_per_id``.
    """
    hits = _find_window_matches(
        deduplicate_by_id(docs), _build_item_windows(benchmark, rules), rules
    )
    aligned = hits.select(
        "doc_id",
        "item_id",
        "item_size",
        "wording",
        (F.col("at") - F.col("item_at")).alias("offset"),
        "item_at",
        "extends",
        F.posexplode(F.arrays_zip("kinds", "asked", "tokens")).alias("step", "token"),
    ).filter("token.asked IS NOT NULL")
    token = F.struct(
        (F.col("item_at") + F.col("step")).alias("at"),
        F.col("token.kinds").alias("kind"),
        F.lower("token.asked").alias("asked"),
        F.lower("token.tokens").alias("found"),
    )

    def if_consistent(tokens: str) -> Column:
        slots = F.filter(tokens, lambda token: token.kind.isNotNull())
        return F.when(_slot_consistency(slots) >= rules.min_consistency, F.col(tokens))

    # Unrelated figures beside a partial copy may spoil its extension, but must not hide the copy.
    alignments = (
        aligned.groupBy("doc_id", "item_id", "item_size", "wording", "offset")
        .agg(
            F.collect_set(token).alias("extended"),
            F.collect_set(F.when(~F.col("extends"), token)).alias("core"),
        )
        .withColumn(
            "tokens", F.coalesce(if_consistent("extended"), if_consistent("core"))
        )
    )
    covered = (
        alignments.select("doc_id", "item_id", "item_size", F.inline("tokens"))
        .groupBy("doc_id", "item_id", "item_size", "at")
        .agg(F.bool_and(F.col("asked") != F.col("found")).alias("changed"))
        .groupBy("doc_id", "item_id", "item_size")
        .agg(
            F.count("*").alias("n_tokens"),
            F.count_if("changed").alias("n_changed_slots"),
        )
        .withColumn("coverage", F.col("n_tokens") / F.col("item_size"))
    )
    held = (F.col("n_tokens") >= rules.min_tokens) | (
        F.col("coverage") >= rules.min_coverage
    )
    return covered.filter(held).select(
        "doc_id", "item_id", "n_tokens", "coverage", "n_changed_slots"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """One row per document id: ``contaminated``, ``n_items``, and the item covered most.

    That item, the lowest id among equals, has its ``item_id``, ``coverage`` and
    ``n_changed_slots``. A clean document has null, 0 and 0. See ``find_leaks``.
    """
    best = F.min(
        F.struct((-F.col("coverage")).alias("rank"), "item_id", "n_changed_slots")
    )
    leaks = find_leaks(docs, benchmark, rules).groupBy("doc_id")
    leaks = leaks.agg(F.count("*").alias("n_items"), best.alias("best"))
    ids = docs.select("doc_id").dropna().distinct()
    return ids.join(leaks, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(-best.rank, 0D) AS coverage",
        "coalesce(best.n_changed_slots, 0) AS n_changed_slots",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id has no leak. See ``find_leaks``."""
    return without_ids(docs, find_leaks(docs, benchmark, rules))


def _template_code(token: Column) -> Column:
    """The placeholder of a slot, or else the hash of the word."""
    folded = F.lower(token)
    return (
        F.when((token < ":") & (token >= "0"), _NUMBER)
        .when(folded.isin(UNITS), _UNIT)
        .when(token == folded, F.xxhash64(token))
        .when(token.rlike(_CAPITALISED), _NAME)
        .otherwise(F.xxhash64(folded))
    )


def _explode_positions(texts: DataFrame, last: Callable[[Column], Column]) -> DataFrame:
    """Replace ``text`` by its ``tokens``, their ``template`` and their ``literal`` hashes.

    There is a row for each position ``at`` up to the ``last`` one for that number of tokens.
    """
    tokens = F.regexp_extract_all(F.col("text").cast("string"), F.lit(_TOKEN), 0)
    end = last(F.array_size("template"))
    return (
        texts.withColumn("tokens", tokens)
        .drop("text")
        .withColumn("template", F.transform("tokens", _template_code))
        .withColumn(
            "literal", F.transform("tokens", lambda token: F.xxhash64(F.lower(token)))
        )
        .withColumn("at", F.explode(F.when(end >= 0, F.sequence(F.lit(0), end))))
    )


def _window_hash(codes: str, width: int) -> Column:
    """The hash of ``width`` codes from ``at`` on, or of as many as are left."""
    return F.xxhash64(*(F.get(codes, F.col("at") + step) for step in range(width)))


def _build_doc_windows(
    docs: DataFrame, width: int, literal_widths: Sequence[int] = ()
) -> DataFrame:
    """Each window's position ``at`` and ``tokens``, under its template and each literal ``key``."""
    keys = F.array(
        _window_hash("template", width),
        *(_window_hash("literal", it) for it in literal_widths)
    )
    return (
        _explode_positions(docs, lambda size: size - min([width, *literal_widths]))
        .withColumn("key", F.explode(keys))
        .select(
            "doc_id",
            "at",
            "key",
            F.slice("tokens", F.col("at") + 1, width).alias("tokens"),
        )
    )


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """The windows of the items under each ``key``; ``extends`` marks those that need an anchor."""
    # Names are known by their capital, so a copy that lost its case matches the second wording.
    text = F.col("text").cast("string")
    wordings = benchmark.select(
        "item_id", F.explode(F.array(text, F.lower(text))).alias("text")
    )
    wordings = wordings.distinct().withColumn("wording", F.xxhash64("text"))

    def last(size: Column) -> Column:
        shortest = max(1, min(rules.min_literals, rules.window))
        return F.when(size >= shortest, F.greatest(size - rules.window, F.lit(0)))

    size = F.array_size("tokens")
    start = F.col("at") + 1
    template = F.slice("template", start, rules.window)
    kinds = F.transform(
        template, lambda code: F.when(code.isin(_NUMBER, _NAME, _UNIT), code)
    )
    literals = rules.window - F.size(F.array_compact(kinds))
    is_anchor = (size >= rules.window) & (literals >= rules.min_literals)
    literal_key = _window_hash("literal", rules.window)
    keys = F.array(
        literal_key,
        F.when(size >= rules.window, _window_hash("template", rules.window)),
    )
    keys = F.explode(F.array_distinct(F.array_compact(keys)))
    windows = _explode_positions(wordings, last).withColumn("key", keys)
    windows = windows.select(
        "key",
        "item_id",
        "wording",
        size.alias("item_size"),
        F.col("at").alias("item_at"),
        F.slice("tokens", start, rules.window).alias("asked"),
        kinds.alias("kinds"),
        is_anchor.alias("is_anchor"),
        (~is_anchor & (F.col("key") != literal_key)).alias("extends"),
    )
    return materialize(windows, "benchmark")


def _find_window_matches(
    docs: DataFrame, item_windows: DataFrame, rules: MatchRules
) -> DataFrame:
    """The pairs of windows that match on their own, and those that extend an anchor's alignment.

    Extensions are looked up by position in a second pass over the anchored documents, so a table
    of figures is never paired with every item that lists some.
    """
    widths = item_windows.agg(F.collect_set(F.size("asked"))).first()[0]
    hits = _join_windows(
        _build_doc_windows(docs, rules.window, sorted(widths)),
        item_windows.filter("NOT extends"),
    )
    anchored = item_windows.filter("is_anchor").select("wording")
    extensions = item_windows.filter("extends").join(anchored, "wording", "left_semi")
    if extensions.isEmpty():
        return hits

    hits = materialize(hits, "hits")
    anchors = hits.filter("is_anchor").selectExpr(
        "doc_id", "wording", "at - item_at AS offset"
    )
    wanted = salted_join(anchors.distinct(), extensions, ["wording"])
    wanted = materialize(
        wanted.withColumn("at", F.expr("offset + item_at")), "wanted-windows"
    )
    if wanted.isEmpty():
        return hits
    windows = _build_doc_windows(with_ids(docs, wanted), rules.window)
    windows = KeyFilter(wanted.select("key")).screen(windows)
    found = windows.join(wanted, ["doc_id", "at", "key"]).select(hits.columns)
    return hits.union(materialize(found, "extensions"))


def _join_windows(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join the windows of the corpus to those of the items, which are broadcast if they are few.

    The windows of a corpus take many times the space of its text. A larger benchmark therefore
    sends only a filter of its keys, and the windows that pass it go on to a salted join.
    """
    size = F.sum(F.octet_length(F.concat_ws("", "asked")) + _WINDOW_OVERHEAD_BYTES)
    if (item_windows.agg(size).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return windows.join(F.broadcast(item_windows), "key")
    likely = materialize(
        KeyFilter(item_windows.select("key")).screen(windows), "likely-windows"
    )
    return salted_join(likely, item_windows, ["key"])


def _slot_consistency(slots: Column) -> Column:
    """One minus the share of slots that give a value a second filler, or two names the same."""

    def surplus(among: Column, side: str) -> Column:
        pairs = F.array_distinct(
            F.transform(among, lambda slot: F.array(slot.asked, slot.found))
        )
        return F.size(pairs) - F.size(F.array_distinct(among[side]))

    names = F.filter(slots, lambda slot: slot.kind == _NAME)
    conflicts = surplus(slots, "asked") + surplus(names, "found")
    return 1 - conflicts / F.greatest(F.size(slots), F.lit(1))
