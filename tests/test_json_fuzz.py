"""Fuzz Spark's JSON parsing against Python's parser using randomly mutated synthetic response bodies."""

import json
import random
from collections import Counter, defaultdict

import pytest

from roadledger.plans.feeds.fields import profile_delivered_fields
from roadledger.schemas import COMPLAINTS, VEHICLES, Feed
from roadledger.sources.responses import with_response_outcomes, stage_pull
from tests.builders import response, table
from tests.compare import assert_same_rows

BODY = (
    r'{"n": -1.5e3, "make": "A", "results": [{"odiNumber": 10, "crash": true, "vin": "q\"\\\n", "x": {"y": [null]},'
    r' "products": [{"type": "é"}, null]}, {}], "engine": {"cylinders": "4"}}'
)
FRAGMENTS = [
    *"{}[]\",:\\ \t\n\x00\x0c0-+.eE/'é",
    "null",
    "true",
    '""',
    "[]",
    "{}",
    '"a":',
    "//",
    "NaN",
    "\\u12",
]
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    list: "array",
    dict: "object",
}


def make_mutated_body(rng: random.Random) -> str:
    body = BODY
    for _ in range(rng.choice([1, 1, 2])):
        offset = rng.randrange(len(body) + 1)
        body = (
            body[:offset]
            + rng.choice(["", *FRAGMENTS])
            + body[offset + rng.choice([0, 0, 1, 1, 2, 5, 20]) :]
        )
    return body


def expected_outcome(body: str, feed: Feed) -> tuple[str | None, list | None]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "bad_json", None
    records = document.get(feed.records_key) if feed.records_key else [document]
    return (None, records) if isinstance(records, list) else ("no_records_key", None)


@pytest.mark.parametrize("feed", [COMPLAINTS, VEHICLES], ids=lambda feed: feed.name)
def test_parsing_mutated_bodies_matches_python_json(spark, feed):
    rng = random.Random(1)
    bodies = [make_mutated_body(rng) for _ in range(5_000)]
    responses_df = table(
        spark,
        feed.table,
        [response(feed, response_id, body) for response_id, body in enumerate(bodies)],
    )
    problems, pages = zip(*(expected_outcome(body, feed) for body in bodies))
    assert_same_rows(
        with_response_outcomes(responses_df, feed).select("response_id", "problem"),
        enumerate(problems),
    )

    staged_pull = stage_pull(responses_df, feed, feed.record)
    positions = [
        (response_id, position)
        for response_id, page in enumerate(pages)
        for position in range(len(page or []))
    ]
    assert_same_rows(staged_pull.records.select("response_id", "position"), positions)
    assert_same_rows(
        staged_pull.totals,
        [(problems.count(None), len(bodies) - problems.count(None), len(positions))],
    )

    objects = [
        record for page in pages for record in page or [] if isinstance(record, dict)
    ]
    type_counts_by_field = defaultdict(Counter)
    for key, value in (item for record in objects for item in record.items()):
        type_counts_by_field[key][JSON_TYPE_NAMES.get(type(value))] += 1
    expected = [
        (
            key,
            counts.total() - counts[None],
            len(objects) - counts.total(),
            ",".join(sorted(filter(None, counts))),
        )
        for key, counts in type_counts_by_field.items()
    ]
    assert_same_rows(
        profile_delivered_fields({feed: responses_df}).select(
            "field", "filled", "absent", "kinds"
        ),
        expected,
    )
