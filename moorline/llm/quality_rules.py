"""Quality rules as a short-circuit cascade, ordered by rejections per unit of cost.

Everything here is SQL, and looks at one row at a time, so no text is shuffled. Each rule is timed
on a sample. The order then decides only how much work is done, never which documents are kept.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, struct, when

from moorline.llm.frames import WORD_PATTERN, with_struct_fields

_WORDS_EXPR = f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)"
_NANO_TIME_EXPR = "bigint(java_method('java.lang.System', 'nanoTime'))"
_NGRAM_SIZE = 5


@dataclass(frozen=True)
class Rule:
    """Rejects a row if the SQL condition ``rejects`` is true. In it, ``text`` is never null."""

    name: str
    rejects: str


@dataclass(frozen=True)
class CascadeStep:
    """A rule, with its mean cost and the share it rejects among the rows that get as far as it."""

    rule: Rule
    nanoseconds: float
    selectivity: float


def _let(name: str, value: str, body: str) -> str:
    """``body``, in which ``name`` stands for ``value``, computed once however often it is used."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count(pattern: str) -> str:
    """The number of bytes in the matches of ``pattern``."""
    return (
        f"(octet_length(text) - octet_length(regexp_replace(text, r'{pattern}', '')))"
    )


def _count_repeated_words(words: str) -> str:
    """How many words lie in a window that occurs twice. Sorting keeps this fast on long texts.

    Most texts have no such window, which a cheaper look at the windows' hashes proves.
    """
    starts = f"sequence(0, size({words}) - {_NGRAM_SIZE})"
    window = ", ".join(f"{words}[at + {step}]" for step in range(_NGRAM_SIZE))
    hashes = f"array_distinct(transform({starts}, at -> xxhash64({window})))"
    spelled = (
        f"transform({starts}, at -> struct(concat_ws(' ', {window}) AS gram, at AS at))"
    )
    has_twin = "(it, i) -> it.gram IN (get(grams, i - 1).gram, get(grams, i + 1).gram)"
    twins = _let(
        "grams", f"sort_array({spelled})", f"sort_array(filter(grams, {has_twin}).at)"
    )
    covered = (
        f"transform(twins, (at, i) -> least({_NGRAM_SIZE}, get(twins, i + 1) - at))"
    )
    total = _let(
        "twins", twins, f"aggregate({covered}, 0, (total, more) -> total + more)"
    )
    return (
        f"CASE WHEN size({words}) <= {_NGRAM_SIZE} THEN 0 "
        f"WHEN size({hashes}) > size({words}) - {_NGRAM_SIZE} THEN 0 ELSE {total} END"
    )


_SYMBOL_COUNT = _count("[#*$%&|<>]+")
_LINES_EXPR = rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')"
_REPEATED_WORD_COUNT = _count_repeated_words("words")
_REPEATED_LINE_COUNT = "size(lines) - size(array_distinct(lines))"

# Too short, or made of repeated phrases.
BASE_RULES = (
    Rule("few_words", f"size({_WORDS_EXPR}) < 10"),
    Rule(
        "repeated_phrases",
        _let("words", _WORDS_EXPR, f"{_REPEATED_WORD_COUNT} > 0.2 * size(words)"),
    ),
)

# Markup, shouting, tables of figures, unbroken strings, and lines that come again and again.
STYLE_RULES = (
    Rule("many_symbols", f"{_SYMBOL_COUNT} > 0.03 * length(text)"),
    Rule("mostly_capitals", f"{_count('[A-Z]+')} > 0.35 * length(text)"),
    Rule("mostly_digits", f"{_count('[0-9]+')} > 0.5 * length(text)"),
    Rule(
        "unbroken_strings", f"{_count(r'(?<![!-~])[!-~]{200,}')} > 0.3 * length(text)"
    ),
    Rule(
        "repeated_lines",
        _let("lines", _LINES_EXPR, f"{_REPEATED_LINE_COUNT} > 0.3 * size(lines)"),
    ),
)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add counts about each whole text, in place of any columns with the same names.

    They are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in
    five-word windows that occur more than once). All are 0 for a null or empty text.
    """
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _SYMBOL_COUNT,
        "n_dup_lines": _let("lines", _LINES_EXPR, _REPEATED_LINE_COUNT),
        "n_repeat_words": _REPEATED_WORD_COUNT,
    }
    fields = ", ".join(f"bigint({count}) AS {name}" for name, count in counts.items())
    zeros = ", ".join(f"0L AS {name}" for name in counts)
    measured = _let("words", _WORDS_EXPR, f"struct({fields})")

    # A generator's output is never substituted into later expressions, so it is computed once.
    once = f"explode(array(IF(text IS NULL, struct({zeros}), {measured})))"
    return with_struct_fields(documents, expr(once))


def sample_documents(documents: DataFrame, rows: int = 1000) -> DataFrame:
    """About so many documents to plan on, drawn by a hash from all over the table."""
    one_in = max(1, documents.count() // rows)
    return documents.filter(f"pmod(xxhash64(doc_id, text), {one_in}) = 0")


def plan_cascade(sample: DataFrame, rules: Sequence[Rule]) -> list[CascadeStep]:
    """Order ``rules`` by timing each of them on every row of a sample.

    Each place goes to the rule that rejects the most per nanosecond among the sampled rows that the
    earlier rules let through. So a rule that only repeats an earlier one goes to the back. Ties go
    to the cheaper rule, then to the given order.
    """
    if not rules:
        return []
    trials = ", ".join(
        _let(
            "began",
            _NANO_TIME_EXPR,
            f"struct({_reject_condition(rule)} AS rejects, {_NANO_TIME_EXPR} - began AS cost)",
        )
        for rule in rules
    )
    costs = array(*(F.sum(col("trials")[index]["cost"]) for index in range(len(rules))))
    tried = (
        _fill_null_text(sample)
        .selectExpr(f"array({trials}) AS trials")
        .groupBy("trials.rejects")
    )
    outcomes = tried.agg(F.count("*").alias("rows"), costs.alias("costs")).collect()

    def step_for(index: int) -> CascadeStep:
        rows = sum(outcome.rows for outcome in outcomes) or 1
        cost = sum(outcome.costs[index] for outcome in outcomes)
        rejected = sum(outcome.rows for outcome in outcomes if outcome.rejects[index])
        return CascadeStep(rules[index], max(cost / rows, 1.0), rejected / rows)

    def merit(index: int) -> tuple[float, float]:
        step = step_for(index)
        return step.selectivity / step.nanoseconds, -step.nanoseconds

    steps, waiting = [], list(range(len(rules)))
    while waiting:
        best = max(waiting, key=merit)
        steps.append(step_for(best))
        waiting.remove(best)
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best]]
    return steps


def apply_cascade(documents: DataFrame, steps: Sequence[CascadeStep]) -> DataFrame:
    """Add ``kept``, and ``rejected_by``: the first rule that fired, after which none was run.

    A null text is judged as an empty one, and a rule that comes out null doesn't fire. Texts of any
    length are read whole. Every row is returned, whatever its id, and so is every column but those
    with one of the new names.
    """
    verdicts = [
        when(expr(_reject_condition(step.rule)), step.rule.name) for step in steps
    ]
    rejected_by = coalesce(*verdicts, lit(None).cast("string"))
    rows = documents.drop("rejected_by", "kept").withColumn("kept", struct("*"))
    judged = _fill_null_text(rows).select(
        "kept", explode(array(rejected_by)).alias("rejected_by")
    )
    return judged.selectExpr("kept.*", "rejected_by", "rejected_by IS NULL AS kept")


def _fill_null_text(documents: DataFrame) -> DataFrame:
    return documents.withColumn("text", expr("coalesce(string(text), '')"))


def _reject_condition(rule: Rule) -> str:
    return f"coalesce({rule.rejects}, false)"
