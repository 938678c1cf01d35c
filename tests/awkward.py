"""Small input tables sampled from edge-case values. All data is synthetic, and much is intentionally malformed."""

import json
import random
from datetime import date, datetime, timedelta, timezone

from roadledger.schemas import COMPLAINTS, STATIONS, VEHICLES, Feed
from tests.builders import response

NAN, INFINITY = float("nan"), float("inf")
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# 2021 has no pull, and 2023 has two on consecutive days.
STATION_PULLS = [
    date(2019, 12, 31),
    date(2020, 6, 1),
    date(2022, 1, 1),
    date(2022, 3, 2),
    date(2022, 12, 31),
]
STATION_PULLS += [date(2023, 3, 1), date(2023, 3, 2)]
COMPLAINT_PULLS = [date(2022, 1, 1), date(2022, 1, 2), date(2023, 7, 1)]

_ISO_DATES = [
    "2020-02-29",
    "2021-02-29",
    "2019-01-05",
    "1900-01-01",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
]
_ISO_DATES += [
    "2020-1-5",
    " 2020-01-05",
    "2020-01-05\n",
    "2020-01-05T00:00:00",
    "２０２０-01-05",
    "1582-10-10",
    "",
    None,
]
_TIMESTAMPS = [
    "2023-01-02",
    "2023-01-02T03:04:05",
    "2023-03-12T02:30:00Z",
    "2023-01-02T03:04:05-05:00",
    "",
    None,
]
_TIMESTAMPS += [
    "2023-01-02T24:00:00",
    "2023-01-02T23:59:60Z",
    "2023-01-02 03:04:05",
    "2023-01-02Z",
    "2023-02-30T01:00:00",
]
_US_DATES = [
    "1/5/2021",
    "01/05/2021",
    "12/31/2020",
    "2/29/2020",
    "6/1/2022",
    "6/9/2022",
    "6/30/2022",
    "5/2/2022",
] * 3
_US_DATES += [
    "2/29/2021",
    "13/1/2021",
    "4/9/21",
    "1/1/0000",
    "1/5/2021 ",
    "001/5/2021",
    "2021-04-09",
    "",
    None,
]
_LONG_NARRATIVE = 'It "stalled", twice\\ and then\r\nit would not start again until the next morning, ça suffit 😠!'

_COORDINATES = [(40.0, -100.0)] * 6 + [
    (89.9999, 10.0),
    (90.0, -170.0),
    (10.0, 179.9999),
    (10.0, -180.0),
    (0.0, 0.0),
]
_COORDINATES += [(0.0, 0.0001), (91.0, 0.0), (None, 5.0), (NAN, NAN), (40.2, -100.0)]

_STATION_VALUES = {
    "id": [*range(-3, 60), None],
    "fuel_type_code": ["ELEC"] * 8 + ["elec", "CNG", "N/D", None],
    "country": ["US"] * 6 + ["CA", "IN", "*", "", None],
    "state": ["OR", "OR", "OR", "ON", "QC", "YT", "on", "*", "", None, None],
    "city": [
        "Salem",
        "Salem",
        "salem",
        "Salemm",
        "Salm",
        "Sale",
        f"{WIDE_SPACE}SALEM\t",
        "Sal😀m",
        "Salém",
        "1 Main",
    ]
    + ["x٣", "x²", "", " ", "A", "B", "AA", 'O"Hare, East', None],
    "access_code": ["public"] * 6 + ["", None],
    "access_days_time": ["all day", "Mon\nTue", "", None],
    "date_last_confirmed": _ISO_DATES,
    "open_date": _ISO_DATES,
    "updated_at": _TIMESTAMPS,
    "ev_level2_evse_num": [
        1.0,
        1.0,
        2.0,
        2.9,
        4.0,
        8.0,
        9.0,
        -0.0,
        -0.5,
        -3.0,
        1e12,
        NAN,
        INFINITY,
        -INFINITY,
        None,
    ],
    "ev_workplace_charging": [True, False, None],
    "ev_network": ["Volt", "volt", "N/D", "", None],
    "ev_network_web": [
        "https://a.example/x",
        "http://awww.b.example:80",
        "HTTP://WWW.c.example",
        "d.example/a/b",
    ]
    + ["d.example", "https:///e", "//", "", None],
    "station_phone": [
        "(212) 555-0142",
        "1-800-555-0199",
        "800-555-PLUG",
        "12345",
        "２１２5550142",
        "",
        None,
    ],
    "ev_connector_types": [["AC"], ["AC"], ["AC", "DC"], ["DC", "AC"], ["AC", "AC"]]
    + [[None, "AC"], [None], [""], [], None],
    "status_code": ["E", "E", "T", None],
    "facility_type": ["MALL", "DEPOT", None, None],
    "ev_pricing": ["free", None, None, None],
    "ng_psi": ["3600", "3000", None],
}

_PRODUCT_VALUES = {
    "type": ["Vehicle"] * 5 + ["Tire", None],
    "productYear": [
        "2019",
        "2020",
        "2020",
        "2021",
        "2021",
        "9999",
        "9998",
        "0999",
        "21",
        "",
        None,
    ],
    "productMake": ["ZORVANE"] * 7 + ["zorvane ", "ÉLAN", None],
    "productModel": ["RIDGEMOTH"] * 6 + ["VAN", "VAN", "", None],
    "manufacturer": ["Plant", None],
    "size": ["R17", None],
}

_COMPLAINT_VALUES = {
    "odiNumber": [*range(-5, 200), None, None, None],
    "manufacturer": ["Zorvane (US, LLC)"] * 4 + ['#The "Z" \\', " ", "", None],
    "crash": [False, False, True, None],
    "fire": [False, False, False, True, None],
    "numberOfInjuries": [0, 0, 0, 2, -1, 2**31 - 1, None],
    "numberOfDeaths": [0, 0, 0, 0, 1, -2, None],
    "dateOfIncident": _US_DATES,
    "dateComplaintFiled": _US_DATES,
    "vin": [*"ABCDEFGHIJKL", "", " ", None],
    "components": [
        "ENGINE",
        "ENGINE",
        "ENGINE,ENGINE",
        "engine",
        "FUEL, PETROL",
        "BRAKES,",
        "NOT STATED",
    ]
    + [",", "", None]
    + [
        f"\x1fENGINE{NO_BREAK_SPACE},\tBRAKES\n",
        ",SEATS",
        "😀,\N{FULLWIDTH TILDE}",
        "\N{ZERO WIDTH SPACE}A,B,C,D",
    ],
    "summary": [
        "It stalled.",
        "The brakes failed badly.",
        "ends in \\",
        "a\rb",
        " ",
        "",
        None,
    ]
    + [_LONG_NARRATIVE, "😠" * 79, "😠" * 80],
}

_RATING = {"area": "North", "standard": "T3", "score": "6.5"}
_VEHICLE_VALUES = {
    "make": ["Zorvane", f" zorvane{NO_BREAK_SPACE}", "Élan", None],
    "model": ["Ridgemoth", "Van ", "Ridgemoth GT", ""],
    "year": ["2019", "2020", "2020", "2021", " 2021", "21", "2020.0", "", None],
    "vehicleClass": ["Car", "Car", "", None],
    "fuelType": ["Petrol", "Petrol", "Electric", "N/D", None],
    "engine": [
        {"cylinders": "4", "displacement": "1.5"},
        {"cylinders": "4.5", "displacement": "1d"},
        {},
        None,
    ]
    + [{"cylinders": "99999999999", "displacement": "NaN"}, ""],
    "cityMpg": ["20", "-3", ".5", "n/a"],
    "combinedMpg": ["25.5", "30", "41.25", "0", "-1", "Infinity", "", None],
    "emissions": [
        {"ratings": ratings}
        for ratings in (_RATING, [_RATING, _RATING], [None, {"score": "x"}], [], {}, "")
    ]
    + [
        {"ratings": json.dumps(_RATING)},
        {"ratings": 5},
        {"ratings": None},
        {},
        "none",
        None,
    ],
}


def _sample_fields(rng: random.Random, field_choices: dict[str, list]) -> dict:
    return {name: rng.choice(choices) for name, choices in field_choices.items()}


def _random_station(rng: random.Random) -> dict:
    latitude, longitude = rng.choice(_COORDINATES)
    if latitude == 40.0:
        latitude = latitude + rng.randrange(12) * 0.0004
        longitude = longitude + rng.randrange(3) * 0.0005
    return _sample_fields(rng, _STATION_VALUES) | {
        "latitude": latitude,
        "longitude": longitude,
    }


def _random_complaint(rng: random.Random) -> dict:
    product = _sample_fields(rng, _PRODUCT_VALUES)
    other_product = _sample_fields(rng, _PRODUCT_VALUES)
    products = rng.choice(
        [
            [product],
            [product],
            [product],
            [product, product],
            [product, other_product],
            [None, product],
            [None],
            [],
            None,
        ]
    )
    return _sample_fields(rng, _COMPLAINT_VALUES) | {"products": products}


def _make_variants(
    rng: random.Random,
    originals: list[dict],
    field_choices: dict[str, list],
    count: int,
) -> list[dict]:
    """Return `count` copies sampled from `originals`, resampling one field in every third copy."""
    variants = [dict(rng.choice(originals)) for _ in range(count)]
    for variant in variants[::3]:
        name = rng.choice(list(field_choices))
        variant[name] = rng.choice(field_choices[name])
    return variants


def _random_request_params(rng: random.Random) -> dict:
    model = rng.choice(["RIDGEMOTH", "RIDGEMOTH", "VAN", ""])
    year = rng.choice(["2020", "2021"])
    return {"req_make": "ZORVANE", "req_model": model, "req_year": year}


def _make_archive_rows(
    rng: random.Random, records: list[dict], pull_dates: list[date]
) -> list[dict]:
    record_numbers = rng.sample(range(-len(records), len(records)), len(records))
    return [
        {"record_no": record_no, "pulled_on": rng.choice(pull_dates)}
        | _random_request_params(rng)
        | record
        for record_no, record in zip(record_numbers, records)
    ]


def _to_api_record(rng: random.Random, record: dict) -> dict:
    payload = {
        name: value
        for name, value in record.items()
        if value == value and value not in (INFINITY, -INFINITY)
    }
    if rng.random() < 0.3:
        payload = {name: value for name, value in payload.items() if value is not None}
        payload |= rng.choice(
            [
                {"City": "Elsewhere"},
                {"posts": {"a": [1]}},
                {"speed": 5.5},
                {"speed": "5"},
                {"a.b": None},
            ]
        )
    if payload.get("id") is not None and rng.random() < 0.2:
        payload["id"] = str(payload["id"])
    return payload


def _make_responses(rng: random.Random, feed: Feed, records: list[dict]) -> list[dict]:
    rows = []
    params_by_request = {
        request_id: _random_request_params(rng) for request_id in range(-2, 45)
    }
    for response_id in rng.sample(range(-10, 200), 110):
        page = [
            _to_api_record(rng, record)
            for record in rng.choices(records, k=rng.choice([0, 1, 5, 9]))
        ]
        page += rng.choice([[], [], [], [None], [{}], [7]])
        document = (
            {feed.records_key: page}
            if feed.records_key
            else _to_api_record(rng, rng.choice(records))
        )
        body = json.dumps(
            document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        invalid_bodies = [
            body[:-1],
            body[:-2],
            body + "x",
            body + body,
            f"[{body}]",
            body.replace('"', "'"),
            "<a/>",
            "null",
        ]
        invalid_bodies += [
            "",
            None,
            "{}",
            json.dumps({feed.records_key: None}),
            json.dumps({feed.records_key: "[]"}),
        ]
        request_id = rng.choice(list(params_by_request))
        row = response(
            feed,
            response_id,
            rng.choice([body, body, f" {body}\n", rng.choice(invalid_bodies)]),
            request_id=request_id,
            vehicle_id=request_id % 40,
            http_status=rng.choice([200] * 8 + [500, 204, None]),
            fetched_at=datetime(2023, 11, 3, tzinfo=timezone.utc)
            + timedelta(seconds=450 * rng.randrange(-4, 12)),
            **params_by_request[request_id],
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    stations = _make_variants(
        rng, [_random_station(rng) for _ in range(110)], _STATION_VALUES, 900
    )
    # Add a pull whose records are all dropped during cleaning.
    stations += [
        _random_station(rng)
        | {"pulled_on": date(2022, 6, 1), "id": None, "access_code": None}
    ] * 2
    complaints = _make_variants(
        rng, [_random_complaint(rng) for _ in range(260)], _COMPLAINT_VALUES, 700
    )
    request_defaults = {
        "url": "https://feed.example/",
        "planned_at": datetime(2023, 11, 3, tzinfo=timezone.utc),
    }
    return {
        "station_records": _make_archive_rows(rng, stations, STATION_PULLS),
        "complaint_records": _make_archive_rows(rng, complaints, COMPLAINT_PULLS),
        "station_responses": _make_responses(rng, STATIONS, stations[:-2]),
        "complaint_responses": _make_responses(
            rng,
            COMPLAINTS,
            complaints + [_random_complaint(rng) | {"odiNumber": 999}] * 30,
        ),
        "vehicle_responses": _make_responses(
            rng, VEHICLES, [_sample_fields(rng, _VEHICLE_VALUES) for _ in range(100)]
        ),
        "planned_requests": [
            request_defaults
            | {
                "request_id": request_id,
                "feed": rng.choice(["stations", "complaints", "vehicles", "other"]),
            }
            for request_id in range(-2, 50)
        ],
    }
