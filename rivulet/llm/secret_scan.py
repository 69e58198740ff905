"""Secret scans: fixed patterns, and character Markov models that tell keys from names."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of secret with a fixed form, in the order in which spans at one place are listed.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex", "random"]
SHORTEST_VALUE = 8

# Strings that the Markov models compare: whole runs of characters found in keys, with a digit and a letter; and
# ordinary words, names, slugs and paths.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{8,}"
ORDINARY = r"[A-Za-z0-9/_-]{4,}"
SEPARATORS = r"[+/_=-]+"
MOST = 3.0  # log-likelihood ratio of a step at most, so that no single pair unseen in training decides
EVIDENCE = 19  # steps from character to character at the least mean ratio that a secret's sum must reach
CODES = 128
BLOCK = 500  # matches or spans of a text that are worked through together

SPAN = "array<struct<start:int,kind_no:int,end:int>>"


def _located(text: Column, pattern: str) -> Column:
    """Every match of a pattern as (start, end, text), in code points.

    The text between matches gives each match's place. Places are summed within
    blocks of matches and then over the blocks, so that a long list isn't copied for every match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("match")))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")
    first = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.char_length(step["match"])
        span = F.struct(start.alias("start"), end.alias("end"), step["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def in_blocks(steps: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK))
        return F.transform(starts, lambda at: F.aggregate(F.slice(steps, at, F.lit(BLOCK)), first, add))

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda sums, block: F.concat(sums, F.array(F.element_at(sums, -1) + block["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), moved))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(
            block["spans"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["match"].alias("match"))
        )

    return F.when(text.rlike(pattern), _once(_once(steps, in_blocks), joined)).otherwise(empty)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often lambdas in ``use`` read it."""
    return F.transform(F.array(value), use)[0]


def _as_spans(located: Column, kind: str) -> Column:
    number = KINDS.index(kind)
    return F.transform(located, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind_no"), m["end"].alias("end")))


def labelled_strings(docs: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Training strings for the Markov models: (word, is_random).

    Values of assigned secrets, access keys and hex keys are random strings;
    words, names, slugs and paths outside them are ordinary. They come from about ``sample_rows``
    documents, chosen by a hash of doc_id.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    some = some.select(F.coalesce("text", F.lit("")).alias("text"))
    value = F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(2))
    keys = F.concat(
        F.filter(value, lambda v: F.length(v) >= SHORTEST_VALUE),
        F.regexp_extract_all("text", F.lit(ACCESS_KEY), F.lit(0)),
        F.regexp_extract_all("text", F.lit(HEX_KEY), F.lit(0)),
    )
    plain = F.regexp_replace("text", f"{ASSIGNED}|{ACCESS_KEY}|{HEX_KEY}", " ")
    words = F.filter(F.regexp_extract_all(plain, F.lit(ORDINARY), F.lit(0)), lambda w: w.rlike("[A-Za-z]"))
    return some.select(F.explode(keys).alias("word"), F.lit(True).alias("is_random")).union(
        some.select(F.explode(words).alias("word"), F.lit(False).alias("is_random"))
    )


def train_random_model(strings: DataFrame, prior: float = 20.0) -> list[float]:
    """Log-likelihood ratio of every character following another: random over ordinary.

    ``strings`` has word and is_random. Both models start from ``prior``
    pseudo-counts per preceding character, spread as characters are by themselves;
    in the random model half of them evenly over the 65 characters of keys, so that
    it also covers alphabets that its samples lack. The result has CODES x CODES entries, whatever the sample's size.
    """
    pairs = (
        strings.groupBy("word", "is_random")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.length("word") >= 2)
        .select("is_random", "n", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))).alias("pair"))
        .select("is_random", "n", F.ascii("pair").alias("a"), F.ascii(F.substr("pair", F.lit(2))).alias("b"))
        .where((F.col("a") < CODES) & (F.col("b") < CODES))
        .groupBy("is_random", "a", "b")
        .agg(F.sum("n").alias("n"))
    )
    counts: dict[bool, dict[tuple[int, int], int]] = {True: {}, False: {}}
    for row in pairs.collect():  # at most 2 x CODES x CODES rows
        counts[row["is_random"]][row["a"], row["b"]] = row["n"]

    def log_chances(table: dict[tuple[int, int], int], even: float) -> list[float]:
        before, after = [0] * CODES, [0] * CODES
        for (a, b), n in table.items():
            before[a] += n
            after[b] += n
        alone = [even / 65 + (1 - even) * (n + 1) / (sum(after) + 65) for n in after]
        return [math.log((table.get((a, b), 0) + prior * alone[b]) / (before[a] + prior)) for a in range(CODES) for b in range(CODES)]

    random, ordinary = log_chances(counts[True], 0.5), log_chances(counts[False], 0.0)
    return [r - o for r, o in zip(random, ordinary, strict=True)]


def scan_secrets(docs: DataFrame, model: list[float], least_ratio: float = 1.0) -> DataFrame:
    """Secrets in every text of ``docs``: all its columns and ``spans``.

    A span is (start, kind_no, end) in code points, end exclusive, kind_no an
    index of KINDS; spans are sorted. Besides the fixed patterns, a run of key
    characters with a digit and a letter is a secret of kind "random" if its
    mean log-likelihood ratio under ``model`` is at least ``least_ratio``, the
    sum at least EVIDENCE times that, and no fixed pattern overlaps it. Only the
    steps within the parts between separators count, and none from digit to
    digit, so dates, numbers and the joints of slugs and paths say nothing. A null or empty text has no spans. Every step
    stays within a row. A column named ``spans`` in ``docs`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    ratios = F.split(F.lit(",".join(f"{min(x, MOST):.5f}" for x in model)), ",").cast("array<double>")

    def is_random(word: Column) -> Column:
        def add(done: Column, part: Column) -> Column:
            steps = F.transform(F.sequence(F.lit(1), F.length(part) - 1), lambda i: F.substr(part, i, F.lit(2)))
            return F.aggregate(
                F.filter(steps, lambda pair: pair.rlike("[A-Za-z]")),
                done,
                lambda so_far, pair: F.struct(
                    (so_far["total"] + F.get(ratios, F.ascii(pair) * CODES + F.ascii(F.substr(pair, F.lit(2))))).alias("total"),
                    (so_far["steps"] + 1).alias("steps"),
                ),
            )

        parts = F.filter(F.split(word, SEPARATORS), lambda part: F.length(part) >= 2)
        start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("steps"))
        return F.aggregate(parts, start, add, lambda done: done["total"] >= least_ratio * F.greatest(done["steps"], F.lit(EVIDENCE)))

    value = lambda m: F.regexp_extract(m["match"], ASSIGNED, 2)
    assigned = F.filter(_located(text, ASSIGNED), lambda m: F.length(value(m)) >= SHORTEST_VALUE)
    fixed = F.concat(
        _as_spans(assigned, "assign"), _as_spans(_located(text, ACCESS_KEY), "access"), _as_spans(_located(text, HEX_KEY), "hex")
    )
    likely = F.filter(_located(text, CANDIDATE), lambda m: is_random(m["match"]))
    found = docs.drop("spans").select("*", fixed.alias("_fixed"), _as_spans(likely, "random").alias("_likely"))
    added = F.filter("_likely", lambda m: ~F.exists("_fixed", lambda f: (f["start"] < m["end"]) & (m["start"] < f["end"])))
    return found.withColumn("spans", F.array_sort(F.concat("_fixed", added)).cast(SPAN)).drop("_fixed", "_likely")


def redact_secrets(docs: DataFrame, model: list[float], mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and n_chars brought up to date.

    Overlapping spans become one mark. Texts without secrets, null ones
    included, stay as they are.
    """
    found = scan_secrets(docs, model)
    last_end = lambda spans: F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))

    def clean_block(first: Column) -> Column:
        """The text from the end of the spans before a block of spans to the end of the block's last one."""
        some = F.struct(last_end(F.slice("spans", F.lit(1), first - 1)).alias("from"), F.slice("spans", first, F.lit(BLOCK)).alias("spans"))
        part = lambda block: F.substr(F.col("text"), block["from"] + 1, F.greatest(last_end(block["spans"]) - block["from"], F.lit(0)))
        return _once(some, lambda block: _once(part(block), lambda text: clean_part(text, block)))

    def clean_part(text: Column, block: Column) -> Column:
        def cut(done: Column, span: Column) -> Column:
            gap = F.substr(text, done["at"] - block["from"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
            more = F.when(span["start"] >= done["at"], F.array(gap, F.lit(mark))).otherwise(F.array().cast("array<string>"))
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["pieces"], more).alias("pieces"))

        start = F.struct(block["from"].alias("at"), F.array().cast("array<string>").alias("pieces"))
        return F.aggregate(block["spans"], start, cut, lambda done: F.array_join(done["pieces"], ""))

    blocks = F.transform(F.sequence(F.lit(1), F.size("spans"), F.lit(BLOCK)), clean_block)
    clean = F.concat(F.array_join(blocks, ""), F.substr(F.col("text"), last_end(F.col("spans")) + 1))
    changed = F.size("spans") > 0
    return found.withColumn("_clean", F.when(changed, clean).otherwise(F.col("text"))).select(
        *(
            F.col("_clean").alias("text")
            if c == "text"
            else F.when(changed, F.char_length("_clean")).otherwise(F.col(c)).cast(docs.schema[c].dataType).alias(c)
            if c == "n_chars"
            else F.col(c)
            for c in docs.columns
        )
    )
