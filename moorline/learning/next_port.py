"""Predict a vessel's next port of call at departure."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moorline.learning import HOLDOUT_CONDITION
from moorline.operators.lookup import Lookup
from moorline.sources.scratch import materialize

# Port history contexts of increasing Markov order; each refines the previous one.
_MARKOV_CONTEXTS = (
    ("from_port",),
    ("from_port", "one_before"),
    ("from_port", "one_before", "two_before"),
)


def predict_next_ports(
    legs: DataFrame,
    holdout_condition: str = HOLDOUT_CONDITION,
    prior_count: float = 3.0,
    repeat_weight: float = 0.3,
) -> DataFrame:
    """Predict the most likely destination and its probability for each leg in the holdout set.

    The model is a Markov chain over ports with interpolated smoothing. First-, second- and
    third-order transition probabilities from the training set are interpolated, with each lower
    order acting as a prior worth ``prior_count`` legs. Because liners repeat their routes, the
    vessel's last destination from the same port is then blended in with ``repeat_weight``. Origins
    unseen in training fall back to that last destination, then to the most frequent destination
    overall, with a confidence of 0.
    """
    vessel_window = "PARTITION BY mmsi ORDER BY departed_at, from_port"
    examples = materialize(
        legs.selectExpr(
            "from_call_id",
            "mmsi",
            "from_port",
            "to_port",
            f"lag(from_port, 1, '') OVER ({vessel_window}) AS one_before",
            f"lag(from_port, 2, '') OVER ({vessel_window}) AS two_before",
            "lag(to_port, 1, '') OVER (PARTITION BY mmsi, from_port ORDER BY departed_at) AS habit",
        ),
        "itineraries",
    )
    holdout_legs = examples.filter(holdout_condition)

    # Reduce both sides to distinct states before joining, to avoid skew from busy ports.
    state_keys = [*_MARKOV_CONTEXTS[-1], "habit"]
    states = holdout_legs.select(state_keys).distinct()
    transitions = materialize(
        examples.filter(f"NOT ({holdout_condition})")
        .groupBy(*_MARKOV_CONTEXTS[-1], "to_port")
        .count(),
        "trips",
    ).withColumnRenamed("to_port", "option")

    first_order, *higher_orders = _MARKOV_CONTEXTS
    candidates = states.join(
        _count_transitions(transitions, first_order), list(first_order)
    ).selectExpr("* EXCEPT (chosen, departures)", "chosen / departures AS chance")
    for context in higher_orders:
        counts = _count_transitions(transitions, context)
        candidates = (
            candidates.join(
                counts.select(*context, "departures").distinct(), list(context), "left"
            )
            .join(counts.drop("departures"), [*context, "option"], "left")
            .selectExpr(
                "* EXCEPT (chosen, departures, chance)",
                f"(coalesce(chosen, 0) + {prior_count}D * chance) "
                f"/ (coalesce(departures, 0) + {prior_count}D) AS chance",
            )
        )
    probability = f"chance + IF(habit = '', 0, {repeat_weight}D) * (double(option = habit) - chance)"
    predictions = candidates.groupBy(state_keys).agg(
        expr(f"min((-({probability}) AS rank, option)) AS best")
    )
    arrival_counts = transitions.groupBy("option").agg(expr("sum(count) AS chosen"))
    most_frequent_port = arrival_counts.selectExpr(
        "min(struct(-chosen, option)).option"
    )
    return (
        Lookup.store(predictions, "likeliest-ports")
        .join(holdout_legs, state_keys, "left")
        .withColumn("popular", most_frequent_port.scalar())
        .selectExpr(
            "from_call_id",
            "mmsi",
            "from_port",
            "to_port AS actual_port",
            "coalesce(best.option, nullif(habit, ''), popular, from_port) AS predicted_port",
            "coalesce(-best.rank, 0) AS confidence",
        )
    )


def _count_transitions(transitions: DataFrame, context: tuple[str, ...]) -> DataFrame:
    """Count each context's transitions per destination (``chosen``) and in total (``departures``)."""
    counts = transitions.groupBy(*context, "option").agg(expr("sum(count) AS chosen"))
    total = f"sum(chosen) OVER (PARTITION BY {', '.join(context)}) AS departures"
    return counts.selectExpr("*", total)
