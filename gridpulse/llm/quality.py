"""Quality rules as a ledger of failure bits with versioned policies.

Every rule is evaluated once. The ledger keeps the measurements and one bit for
each failed rule, so that policies can be applied, changed and compared later
without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import BLANKS, read_documents, row_key, select_rows, stored, whole_text

WINDOW_WORDS = 5

#: Letters of scripts that put no blanks between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]+"

#: Each rule's bit is its place in this list. A rule fails where its condition on the measurements holds.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 and 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or (word_chars > 15 * n_words and not unspaced)",
}

#: Rules that reject a document, by policy version.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "many_symbols", "repeated_lines", "odd_word_length"),
}
CURRENT_POLICY = 2


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeat_words(words: str) -> Column:
    """Words inside windows of five that occur twice or more in the text.

    Windows are compared by 64-bit hashes. Most texts repeat none, which their
    number of distinct hashes shows. In the others, hashes sorted with their
    places bring equal windows together; each repeated window then adds the
    words up to the next one.
    """
    window = ", ".join(f"{words}[i + {k}]" for k in range(WINDOW_WORDS))
    hashes = f"transform(sequence(0, size({words}) - {WINDOW_WORDS}), i -> xxhash64({window}))"
    return F.expr(f"case when size({words}) >= {WINDOW_WORDS} then {hashes} else cast(array() as array<bigint>) end")


def _mostly_unspaced(text: Column) -> Column:
    """Whether over half of the letters belong to scripts without blanks between words."""
    letters = F.regexp_replace(text, r"\P{L}+", "")
    return 2 * F.length(F.regexp_replace(letters, UNSPACED, "")) < F.length(letters)


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of every text, one row per input row.

    Words are runs of characters other than blanks; a missing text has none.
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier one), ``n_repeat_words``; also ``key`` and ``doc_id``.
    ``unspaced`` says of texts with over 15 characters a word whether their
    script puts no blanks between words; of others it is false.
    """
    text = F.col("text")
    rows = docs.select(row_key().alias("key"), "doc_id", whole_text().alias("text"))
    rows = rows.select(
        "key",
        "doc_id",
        "text",
        F.length(F.translate(text, BLANKS, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
        F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0).alias("lines"),
        F.filter(F.split(text, "[\\x20\\x09-\\x0D]+", -1), lambda word: word != "").alias("words"),
    )
    rows = rows.withColumn("windows", _repeat_words("words"))
    repeated = F.expr(
        """
        aggregate(
          array_sort(
            flatten(
              transform(
                array(array_sort(transform(windows, (h, i) -> named_struct('h', h, 'i', i)))),
                s -> transform(
                  filter(s, (x, k) -> (k > 0 and s[k - 1].h = x.h) or (k + 1 < size(s) and s[k + 1].h = x.h)),
                  x -> x.i
                )
              )
            )
          ),
          named_struct('n', 0L, 'end', 0),
          (a, i) -> named_struct('n', a.n + 5 - greatest(a.end - i, 0), 'end', i + 5),
          a -> a.n
        )
        """
    )
    return rows.select(
        "key",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0)).otherwise(repeated).cast("long").alias("n_repeat_words"),
        F.when(F.col("word_chars") > 15 * F.size("words"), _mostly_unspaced(text)).otherwise(False).alias("unspaced"),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document with ``failed``, the bits of the rules that it fails.

    The ledger is stored, so filters on it never measure a text again.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return stored(measure(docs).withColumn("failed", failed), "quality-ledger")


def passes(version: int = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failed").bitwiseAND(policy_mask(POLICIES[version])) == 0


def ablations(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy rejects, and what only that rule rejects.

    Documents are first counted by their failure bits, so that any number of
    policies can be compared over a handful of rows.
    """
    mask = policy_mask(POLICIES[version])
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).alias("bit")) for r in POLICIES[version]]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("failed", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("rejected_alone"),
        )
    )


def keep_good_documents(docs: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """The documents that a policy keeps, with all their columns."""
    return select_rows(docs, rule_ledger(docs).where(passes(version)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measurements, the verdict of the first policy and that of the current one."""
    ledger = rule_ledger(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(*columns, (~passes(1)).alias("base_failed"), passes().alias("kept"), "failed")


def quality_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for the documents table."""
    return quality_verdicts(read_documents(spark, tables_dir))
