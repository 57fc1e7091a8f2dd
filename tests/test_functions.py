"""Tests for the scalar column functions, using synthetic and deliberately malformed values."""

from itertools import product

import pytest
from pyspark.sql.functions import col, expr, format_string, struct

from flawmill.functions import cvss, cvss_scores, names, ssvc, times, variants, versions


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to strings and maps each input to its result."""

    def apply_function(function, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", function(col("text"))).collect())

    return apply_function


def parse_variant(json_text):
    return variants.read(
        variants.parse_object(format_string('{"v": %s}', json_text)), "v", "variant"
    )


def test_parse_object_accepts_only_a_single_json_object(evaluate):
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{} x",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    parsed = evaluate(
        lambda text: variants.parse_object(text).isNotNull(), valid + invalid
    )
    assert parsed == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (variants.text, {'"7"': "7", '""': ""}, ["7", "true", "null", '["a"]', "{}"]),
        (
            variants.integer,
            {"-7": -7, str(2**63 - 1): 2**63 - 1},
            ["7.0", "1e2", '"7"', "true", str(2**63)],
        ),
        (variants.number, {"7": 7.0, "7.5": 7.5, "1e1": 10.0}, ['"7"', "true", "[7]"]),
        (
            variants.decimal,
            {"7": 7.0, '"+7.50"': 7.5},
            ['"7.5f"', '" 7"', '"1e1"', '".5"', '"NaN"', "true"],
        ),
        (
            variants.flag,
            {"true": True, '"FALSE"': False},
            ["1", '"yes"', '""', "[true]"],
        ),
        (
            variants.scalar_text,
            {"12": "12", "2.0": "2.0", "2.5": "2.5", "true": "true"},
            ["null", "[]", "{}"],
        ),
        (
            variants.scalar_texts,
            {'["a", 1, null]': ["a", "1", None], "[]": []},
            ['"[1]"', "[[1]]", "[{}]"],
        ),
    ],
)
def test_variant_readers_return_null_on_type_mismatch(
    evaluate, reader, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate(lambda text: reader(parse_variant(text)), expected) == expected


def test_source_timestamps_normalize_to_iso_idempotently(evaluate):
    valid = {
        "2024-05-15T10:20:30.123Z": "2024-05-15T10:20:30.123000",
        "2024-05-15T10:20:30.000z": "2024-05-15T10:20:30",
        "2024-5-7T1:2:3": "2024-05-07T01:02:03",
        "2024-02-29": "2024-02-29T00:00:00",
    }
    invalid = [
        "2023-02-29",
        "2024",
        "2024-05-15 10:20:30",
        "2024-05-15T10:20:30+02:00",
        "2024-05-15T1:2:3.1234567",
    ]
    expected = valid | {text: text for text in valid.values()} | dict.fromkeys(invalid)
    assert (
        evaluate(
            lambda text: times.format_iso_timestamp(times.source_time(text)), expected
        )
        == expected
    )


def test_decode_vector_returns_version_specific_metrics(evaluate):
    v3_metrics = (
        "ADJACENT_NETWORK",
        "HIGH",
        "LOW",
        "REQUIRED",
        "CHANGED",
        None,
        ["HIGH"],
        ["NONE"],
        [""],
    )
    v4_metrics = (
        "PHYSICAL",
        "",
        "",
        "",
        None,
        "PRESENT",
        ["HIGH", "LOW"],
        ["NONE"],
        [],
    )
    expected = {
        "CVSS:3.1/AV:A/AC:H/PR:L/UI:R/S:C/C:H/I:N/A:X": v3_metrics,
        "CVSS:4.0/AV:N/AV:P/AT:P/UI:A/SC:L/VC:H/SI:N": v4_metrics,
        "AV:N/AC:L/Au:N/C:P": ("", "LOW", "", "", None, None, None, None, None),
        "CVSS:3.1/AV:N/": None,
        "CVSS:3.1/AV:N:L": None,
    }
    assert evaluate(cvss.decode_vector, expected) == expected


def test_ssvc_column_and_sql_functions_match_decision_table(spark):
    # Order per exploitation status: not automatable (partial, total impact), then automatable (partial, total impact).
    decision_table = {
        "none": "Track Track Track Attend",
        "PoC": "Track Attend Attend Attend",
        "active": "Attend Act Act Act",
        " active": "Unknown " * 4,
        None: "Unknown " * 4,
    }
    cases = [
        (exploitation, *options, decision)
        for exploitation, decisions in decision_table.items()
        for option_pairs in (
            product((False, True), ("partial", "total")),
            product((None, True), (None, "Total")),
        )
        for options, decision in zip(option_pairs, decisions.split(), strict=True)
    ]
    df = spark.createDataFrame(
        cases,
        "exploitation string, automatable boolean, impact string, expected string",
    )
    ssvc.register_decision(spark)
    decision_col = ssvc.compute_decision(df.exploitation, df.automatable, df.impact)
    result_df = df.select(
        "expected",
        decision_col,
        expr("ssvc_decision(exploitation, automatable, impact)"),
    )
    assert all(len(set(row)) == 1 for row in result_df.collect())


def test_well_known_cvss3_scores(evaluate):
    expected = {
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:H/I:H/A:H": 10.0,
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H/E:U/AV:P": 9.8,
        "CVSS:3.1/AV:L/AC:L/PR:L/UI:N/S:U/C:H/I:H/A:H": 7.8,
        "CVSS:3.1/AV:N/AC:L/PR:L/UI:R/S:C/C:L/I:L/A:N": 5.4,
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:N/I:N/A:N": 0.0,
        "CVSS:3.1/AC:L/AV:N/PR:N/UI:N/S:U/C:H/I:H/A:H": None,
    }
    assert evaluate(cvss_scores.v3_base_score, expected) == expected


def build_v4_vector(codes):
    keys = ("AV", "AC", "AT", "PR", "UI", "VC", "VI", "VA", "SC", "SI", "SA")
    return "CVSS:4.0" + "".join(
        f"/{key}:{code}" for key, code in zip(keys, codes.replace(" ", ""), strict=True)
    )


def test_well_known_cvss4_scores(evaluate):
    scores = {
        "NLNNN HHH HHH": 10.0,
        "NLNNN HHH NNN": 9.3,
        "NHNNN HHH NNN": 9.2,
        "NLNLN HHH NNN": 8.7,
        "NLNNN HNN NNN": 8.7,
        "NLNHN HHH NNN": 8.6,
        "LLNLN HHH NNN": 8.5,
        "NLPNP HHH NNN": 7.7,
        "LLPLN HHH NNN": 7.3,
        "NLNLN HNN NNN": 7.1,
        "NLNNN LLL NNN": 6.9,
        "NLNLN LLL NNN": 5.3,
        "NLNNA NNN LLN": 5.1,
        "LLNLN NNL NNN": 4.8,
        "NHNLN LLL NNN": 2.3,
        "NLNNN NNN NNN": 0.0,
        "NLNNR HHH NNN": None,
    }
    expected = {build_v4_vector(codes): score for codes, score in scores.items()}
    assert evaluate(cvss_scores.v4_base_score, expected) == expected


def test_expected_path_buckets_ids_by_year_and_thousand(evaluate):
    expected = {
        "CVE-2024-0999": "2024/0xxx/CVE-2024-0999.json",
        "CVE-2024-012345": "2024/12xxx/CVE-2024-012345.json",
        f"CVE-2024-{'9' * 18}": f"2024/{'9' * 15}xxx/CVE-2024-{'9' * 18}.json",
    } | dict.fromkeys(
        [f"CVE-2024-{'9' * 19}", "CVE-2024-123", "cve-2024-1234", "CVE-2024-1234\n"]
    )
    assert evaluate(names.expected_path, expected) == expected


def test_sort_key_follows_version_order(evaluate):
    ascending = [
        "0.9",
        "1.9",
        "1.10-dev",
        "1.10a1",
        "1.10-beta.2",
        "1.10-RC2",
        "1.10-rc10",
        "1.10",
        "1.10.0.1",
        "10",
    ]
    keys = evaluate(versions.sort_key, [*ascending, "v1.10.0", "unspecified"])
    assert sorted(reversed(ascending), key=keys.get) == ascending
    assert keys["v1.10.0"] == keys["1.10"]
    assert keys["unspecified"] is None


def test_parses_version_statements_into_ranges(spark):
    unknown = ("unknown", None, None, None, None)
    free_text_cases = {
        "v2.0-rc1": ("exact", "2.0-rc1", True, "2.0-rc1", True),
        "2.1 and older": ("range", None, None, "2.1", True),
        "All versions  prior to 3": ("range", None, None, "3", False),
        ">= 1.2, < 1.4.1": ("range", "1.2", True, "1.4.1", False),
        "1.0 through 1.5": ("range", "1.0", True, "1.5", True),
        "after 4": ("range", "4", False, None, None),
        "4.9.x": ("range", "4.9", True, "4.10", False),
        "*": ("all", None, None, None, None),
        "unspecified": unknown,
        None: unknown,
    }
    expected = {
        (text, None, None, None): bounds for text, bounds in free_text_cases.items()
    } | {
        ("1.0", "1.5", False, "semver"): ("range", "1.0", True, "1.5", False),
        ("unspecified", "1.5", True, "custom"): ("range", None, None, "1.5", True),
        ("1.0", "*", False, "semver"): ("range", "1.0", True, None, None),
        ("1.0", "next spring", False, "custom"): unknown,
        ("1da177e", "9b1deb4", False, "git"): (
            "commits",
            "1da177e",
            True,
            "9b1deb4",
            False,
        ),
    }
    entries_df = spark.createDataFrame(
        list(expected), "version string, end string, included boolean, type string"
    )
    ranges_df = entries_df.select(
        struct("*"), versions.parse_version_range(*map(col, entries_df.columns))
    )
    assert dict(ranges_df.collect()) == expected
