"""Independent DuckDB SQL implementations of this package's column expressions."""

_SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def pieces(text: str) -> str:
    return f"list_transform(string_split({text}, ','), lambda piece: {trim_whitespace('piece')})"


def split_distinct(text: str) -> str:
    return f"list_distinct(list_filter({pieces(text)}, lambda piece: piece <> ''))"


def parse_iso_date(text: str) -> str:
    is_well_formed = (
        rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({text} AS DATE) END"


def parse_local_timestamp(text: str) -> str:
    pattern = r"\d\d\d\d-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"
    is_well_formed = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return (
        f"CASE WHEN {is_well_formed} THEN TRY_CAST(left({text}, 19) AS TIMESTAMP) END"
    )


def parse_us_date(text: str) -> str:
    is_well_formed = rf"regexp_full_match({text}, '\d\d?/\d\d?/\d\d\d\d') AND right({text}, 4) <> '0000'"
    return f"CASE WHEN {is_well_formed} THEN try_strptime({text}, '%m/%d/%Y')::DATE END"


def fill_missing_date(text: str) -> str:
    return f"coalesce({text}, '1900-01-01')"


def truncate_or_zero(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN trunc({value}) ELSE 0 END"


def parse_integer(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN TRY_CAST({text} AS INTEGER) END"


def parse_decimal(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


def url_host(url: str) -> str:
    return f"string_split({url}, '/')[3]"


def normalise_website(url: str) -> str:
    host = f"coalesce({url_host(url)}, 'N/D')"
    return f"CASE WHEN {host} = 'N/D' OR contains({host}, 'www.') THEN {host} ELSE 'www.' || {host} END"


def strip_non_alnum(text: str) -> str:
    return f"regexp_replace({text}, '[^a-zA-Z0-9]', '', 'g')"


def format_phone(text: str) -> str:
    alnum = f"coalesce({strip_non_alnum(text)}, '0000000000')"
    return f"substr({alnum}, 1, 3) || '-' || substr({alnum}, 4, 3) || '-' || substr({alnum}, 7, 4)"
