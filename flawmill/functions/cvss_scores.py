"""Compute base scores from vectors according to the public CVSS 3.1 and 4.0 specifications."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    concat_ws,
    get,
    greatest,
    instr,
    least,
    lit,
    size,
    when,
)

from flawmill.functions.columns import (
    extract_group,
    evaluate_once,
    struct_of,
    map_lookup,
)
from flawmill.functions.cvss import extract_metric_code

# CVSS 3.1 base metric weights, in vector order. The scope weight multiplies the total.
_IMPACT_WEIGHTS = {"N": 0.0, "L": 0.22, "H": 0.56}
_V3_WEIGHTS = {
    "AV": {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2},
    "AC": {"L": 0.77, "H": 0.44},
    "PR": {"N": 0.85, "L": 0.62, "H": 0.27},
    "UI": {"N": 0.85, "R": 0.62},
    "S": {"U": 1.0, "C": 1.08},
    "C": _IMPACT_WEIGHTS,
    "I": _IMPACT_WEIGHTS,
    "A": _IMPACT_WEIGHTS,
}
_PRIVILEGES_IF_SCOPE_CHANGED = {"N": 0.85, "L": 0.68, "H": 0.5}

# CVSS 4.0 base metrics in vector order, each with its codes from most to least severe.
_V4_CODES = {
    "AV": "NALP",
    "AC": "LH",
    "AT": "NP",
    "PR": "NLH",
    "UI": "NPA",
} | dict.fromkeys(("VC", "VI", "VA", "SC", "SI", "SA"), "HLN")
# Scores from the specification for macrovectors reachable from base metrics. Keys are the EQ1, EQ2
# and EQ4 levels; the five scores correspond to EQ3/EQ6 levels 00, 01, 10, 11 and 21.
_V4_SCORES = {
    "001": [10.0, 9.6, 9.3, 9.2, 7.9],
    "002": [9.3, 9.0, 8.8, 8.0, 6.9],
    "011": [9.5, 9.1, 9.2, 8.2, 7.1],
    "012": [9.2, 8.1, 8.4, 7.0, 6.3],
    "101": [9.4, 8.9, 8.6, 7.6, 6.5],
    "102": [8.7, 7.5, 7.2, 5.7, 5.3],
    "111": [9.0, 7.7, 7.4, 5.9, 5.8],
    "112": [7.7, 6.6, 6.1, 5.2, 2.3],
    "201": [8.6, 7.4, 7.2, 5.7, 4.7],
    "202": [7.0, 5.4, 5.3, 3.6, 2.4],
    "211": [7.3, 5.5, 6.1, 5.1, 2.4],
    "212": [5.4, 4.3, 4.6, 1.8, 1.0],
}


def v3_base_score(vector: Column) -> Column:
    """Compute the CVSS 3.1 base score; null unless the vector starts with all base metrics in standard order."""
    return _score_base_metrics(
        vector,
        "3[.]1",
        _V3_WEIGHTS,
        lambda base: evaluate_once(_v3_weights(base), _compute_v3_score),
    )


def v4_base_score(vector: Column) -> Column:
    """Compute the CVSS 4.0 base score; null unless the vector starts with all base metrics in standard order."""

    def compute_score(base: Column) -> Column:
        steps = struct_of(
            **{
                key: instr(lit(codes), extract_metric_code(base, key)) - 1
                for key, codes in _V4_CODES.items()
            }
        )
        return evaluate_once(
            evaluate_once(steps, _compute_macrovector), _interpolate_v4_score
        )

    return _score_base_metrics(vector, "4[.]0", _V4_CODES, compute_score)


def _score_base_metrics(
    vector: Column,
    version_pattern: str,
    metrics: Mapping[str, Iterable[str]],
    score_func: Callable[[Column], Column],
) -> Column:
    """Score the vector's base metrics, ignoring any that follow, such as threat and environmental metrics."""
    metrics_pattern = "".join(
        f"/{key}:[{''.join(codes)}]" for key, codes in metrics.items()
    )
    return evaluate_once(
        extract_group(vector, f"(?s)(CVSS:{version_pattern}{metrics_pattern})(/.*)?"),
        lambda base: when(base != "", score_func(base)),
    )


def _v3_weights(base: Column) -> Column:
    scope_changed = extract_metric_code(base, "S") == "C"
    weights = {
        key: map_lookup(extract_metric_code(base, key), mapping)
        for key, mapping in _V3_WEIGHTS.items()
    }
    weights["PR"] = when(
        scope_changed,
        map_lookup(extract_metric_code(base, "PR"), _PRIVILEGES_IF_SCOPE_CHANGED),
    ).otherwise(weights["PR"])
    return struct_of(changed=scope_changed, **weights)


def _compute_v3_score(weight: Column) -> Column:
    impact_subscore = 1 - (1 - weight["C"]) * (1 - weight["I"]) * (1 - weight["A"])
    impact = when(
        weight["changed"],
        7.52 * (impact_subscore - 0.029) - 3.25 * (impact_subscore - 0.02) ** 15,
    ).otherwise(6.42 * impact_subscore)
    exploitability = 8.22 * weight["AV"] * weight["AC"] * weight["PR"] * weight["UI"]
    total = least(weight["S"] * (impact + exploitability), lit(10))
    # Round to five decimals first so that floating-point error is not rounded up to the next tenth.
    return when(impact > 0, ceil(F.round(total * 100_000) / 10_000) / 10).otherwise(0.0)


def _compute_macrovector(steps: Column) -> Column:
    """Compute the equivalence set levels and their total severity distances from the most severe codes."""
    access = [steps[key] for key in ("AV", "PR", "UI")]
    vulnerable = [steps[key] for key in ("VC", "VI", "VA")]
    subsequent = [steps[key] for key in ("SC", "SI", "SA")]
    is_physical = steps["AV"] == _V4_CODES["AV"].index("P")
    return struct_of(
        eq1=when(sum(access) == 0, 0)
        .when((least(*access) == 0) & ~is_physical, 1)
        .otherwise(2),
        eq2=greatest(steps["AC"], steps["AT"]),
        eq3=when(steps["VC"] + steps["VI"] == 0, 0)
        .when(least(*vulnerable) == 0, 1)
        .otherwise(2),
        eq4=when(least(*subsequent) == 0, 1).otherwise(2),
        access=sum(access),
        vulnerable=sum(vulnerable),
        subsequent=sum(subsequent),
        harmless=least(*vulnerable, *subsequent) == _V4_CODES["VC"].index("N"),
    )


def _interpolate_v4_score(macro: Column) -> Column:
    """Return the macrovector score minus the mean reduction across equivalence sets that have a lower level.

    Each reduction is the score gap to the next lower level, scaled by the vector's proportional severity distance.
    """
    eq1, eq2, eq3, eq4 = (macro[name] for name in ("eq1", "eq2", "eq3", "eq4"))

    def lookup_score(
        eq1_level: Column, eq4_level: Column, impact_index: Column
    ) -> Column:
        return get(
            map_lookup(concat_ws("", eq1_level, eq2, eq4_level), _V4_SCORES),
            impact_index,
        )

    macro_score = lookup_score(eq1, eq4, 2 * eq3)
    lower_impact_score = greatest(
        lookup_score(eq1, eq4, 2 * eq3 + 1),
        when(eq3 == 0, lookup_score(eq1, eq4, lit(2))),
    )
    reductions = [
        (macro_score - lookup_score(eq1 + 1, eq4, 2 * eq3))
        * (macro["access"] - lit([0, 1, 3])[eq1])
        / lit([1, 4, 5])[eq1],
        (macro_score - lower_impact_score) * (macro["vulnerable"] - eq3) / (7 + eq3),
        (macro_score - lookup_score(eq1, eq4 + 1, 2 * eq3)) * macro["subsequent"] / 5,
        # Complexity (at its top level) and exploit maturity (always) have a lower level but zero severity distance.
        when(eq2 == 0, 0.0),
        lit(0.0),
    ]
    mean_reduction = evaluate_once(array_compact(array(*reductions)), _mean)
    return when(macro["harmless"], 0.0).otherwise(
        F.round(macro_score - mean_reduction + 1e-6, 1)
    )


def _mean(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda total, number: total + number) / size(
        numbers
    )
