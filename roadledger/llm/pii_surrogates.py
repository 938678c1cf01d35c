"""Format-preserving PII pseudonymisation using only Spark SQL expressions.

Each surrogate is derived from a secret key and the entity, and preserves the entity's kind, script and format:
digits stay digits, vowels stay vowels, card numbers stay valid, and given names keep their gender. All variants
of an entity map to the same surrogate across the corpus. A candidate is rejected if it collides with a real
entity in the corpus or an already assigned surrogate, so distinct entities stay distinct.
"""

import hmac
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    every,
    explode,
    greatest,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    repeat,
    right,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from roadledger.llm import pii_detection as detection
from roadledger.llm.documents import document_key, join_results, bind_once
from roadledger.llm.pii_detection import split_characters, extract_digits
from roadledger.llm.scratch import materialise_and_free_shuffles

# After this many collisions the format is treated as exhausted, and each retry generates a longer candidate.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Each character is replaced using the alphabet of the first character class that matches its lowercase form.
_ALPHABETS = (
    (r"\p{N}", string.digits),
    ("[aeiouyàáâãäåæèéêëìíîïòóôõöøœùúûü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", _char_range("ا", "غ")),
    (r"\p{IsHebrew}", _char_range("א", "ת")),
    (r"\p{IsDevanagari}", _char_range("क", "ह")),
    (r"\p{IsThai}", _char_range("ก", "ฮ")),
    (r"\p{IsHiragana}", _char_range("か", "も")),
    (r"\p{IsKatakana}", _char_range("カ", "モ")),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴明华文英伟芳"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
_HEXADECIMAL = (("[0-9]", string.digits), ("[a-f]", "abcdef"))

# Prefix and suffix patterns preserved for each entity kind: country code, card network, top-level domain,
# key issuer, and a name's particle and gendered ending.
_PRESERVED_AFFIXES = {
    "phone": (r"^\+[0-9]{2}", "$"),
    "card": ("^.", "$"),
    "email": ("^", r"\.[^.]+$"),
    "secret": (f"^(?:{detection.KEY_PREFIX})", "$"),
    "name": (
        r"^(?:O['’]|Ma?c)(?=\p{Lu})",
        "(?<=..)(?:[sc]k[ia]|ová|a|[ое]ва?|ина?|ский|ская|[ая]|ος|ου|ης|ας|[αη])$",
    ),
}


def _seeded_random_index(
    seed: Column, position: Column, n_choices: Column | int
) -> Column:
    return (
        conv(substring(sha2(concat(seed, position), 256), 1, 12), 16, 10).cast("long")
        % n_choices
    ).cast("int")


def _match_case(original: Column, character: Column) -> Column:
    return when(original != F.lower(original), upper(character)).otherwise(character)


def _interleave(outer: Column, inner: Column) -> Column:
    return array_join(zip_with(outer, inner, lambda a, b: concat_ws("", a, b)), "")


def _randomise_characters(
    text: Column, seed: Column, alphabets: Sequence[tuple[str, str]]
) -> Column:
    """Replace each letter and digit with a pseudorandom character of the same class."""

    def replace_character(character: Column, position: Column) -> Column:
        lower = F.lower(character)
        alphabet = coalesce(
            *(when(lower.rlike(pattern), letters) for pattern, letters in alphabets),
            character,
        )
        replacement = bind_once(
            alphabet,
            lambda letters: substring(
                letters, _seeded_random_index(seed, position, length(letters)) + 1, 1
            ),
        )
        return _match_case(character, replacement)

    return array_join(transform(split_characters(text), replace_character), "")


def _generate_ip_address(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate an address with the same digits per octet, falling back to any octets, then out-of-range values."""

    def generate_octet(octet: Column, position: Column) -> Column:
        width_index = length(octet) - 1
        extra_attempts = attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS
        same_width_octet = lit([1, 10, 100])[width_index] + _seeded_random_index(
            seed, position, lit([9, 90, 124])[width_index]
        )
        limit = 256 * greatest(extra_attempts - _MAX_FORMAT_PRESERVING_ATTEMPTS, lit(1))
        return (
            when(extra_attempts < 0, same_width_octet)
            .otherwise(_seeded_random_index(seed, position, limit))
            .cast("string")
        )

    return array_join(transform(split(value, r"\."), generate_octet), ".")


def _with_check_digit(number: Column) -> Column:
    payload = regexp_replace(number, ".$", "")
    return concat(
        payload, (10 - detection.luhn_remainder(concat(payload, lit("0")))) % 10
    )


def _propose_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a candidate `surrogate` for each `kind`, `value` and `attempt`."""
    kind, value, attempt, seed, prefix, suffix = map(
        col, ("kind", "value", "attempt", "seed", "head", "tail")
    )
    # Use a digest so the raw key never appears in the query plan.
    derived_key = hmac.digest(key.encode(), b"surrogates", "sha256").hex()
    columns = {
        "seed": sha2(concat_ws("\n", lit(derived_key), kind, attempt, value), 256)
    }
    for affix_index, name in enumerate(("head", "tail")):
        affixes = (
            when(kind == entity_kind, regexp_extract(value, patterns[affix_index], 0))
            for entity_kind, patterns in _PRESERVED_AFFIXES.items()
        )
        columns[name] = coalesce(*affixes, lit(""))

    stem = substring(
        value, length(prefix) + 1, length(value) - length(prefix) - length(suffix)
    )
    padding = repeat(
        F.lower(substring(stem, 1, 2)),
        greatest(attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1, lit(0)),
    )
    template = concat(substring(stem, 1, 2), padding, substr(stem, lit(3)))
    is_hex_secret = (kind == "secret") & value.rlike(r"^\p{XDigit}+$")
    body = when(
        is_hex_secret, _randomise_characters(template, seed, _HEXADECIMAL)
    ).otherwise(_randomise_characters(template, seed, _ALPHABETS))

    def apply_kind_rules(text: Column) -> Column:
        ip_case = when(kind == "ip_address", _generate_ip_address(value, seed, attempt))
        return ip_case.when(kind == "card", _with_check_digit(text)).otherwise(text)

    surrogate = bind_once(concat(prefix, body, suffix), apply_kind_rules)
    return entities.withColumns(columns).select(
        kind, value, attempt, surrogate.alias("surrogate")
    )


def _given_name_surrogates(key: str) -> Column:
    """Map each listed name to the next name of the same script and gender, in a cyclic order derived from the key."""
    entries = []
    for names in detection.GIVEN_NAMES.values():
        permuted = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        entries += [
            f"{name}:{next_name}"
            for name, next_name in zip(permuted, permuted[1:] + permuted[:1])
        ]
    return str_to_map(lit(",".join(entries)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `value`) pair.

    Listed given names are permuted among themselves. All other entities are retried until their candidate is
    neither a real value nor already assigned. If several share a candidate, it goes to the smallest value.
    """
    name_mapping = explode(_given_name_surrogates(key)).alias("value", "surrogate")
    assigned = [
        entities.sparkSession.range(1).select(lit("name").alias("kind"), name_mapping)
    ]
    distinct_entities = (
        entities.select("kind", "value")
        .filter(~col("value").isin(detection.LISTED_NAMES))
        .distinct()
    )
    pending = originals = materialise_and_free_shuffles(
        distinct_entities.withColumn("attempt", lit(0))
    )
    while not pending.isEmpty():
        reserved = reduce(
            DataFrame.union,
            [originals.select("value"), *(df.select("surrogate") for df in assigned)],
        )
        candidates = _propose_surrogates(pending, key).select(
            "surrogate", struct("value", "kind").alias("claimant")
        )
        by_surrogate = candidates.unionByName(
            reserved.toDF("surrogate"), allowMissingColumns=True
        ).groupBy("surrogate")
        resolved = by_surrogate.agg(
            F.min("claimant").alias("winner"),
            every(col("claimant").isNotNull()).alias("free"),
        )
        assigned.append(
            materialise_and_free_shuffles(
                resolved.filter("free").select(
                    "winner.kind", "winner.value", "surrogate"
                )
            )
        )
        rejected = pending.join(assigned[-1], ["kind", "value"], "anti")
        pending = materialise_and_free_shuffles(
            rejected.withColumn("attempt", col("attempt") + 1)
        )
    return reduce(DataFrame.union, assigned)


def _normalise_mention(kind: Column, mention: Column) -> Column:
    """Return the canonical form of a mention. North American phone numbers reduce to their last ten digits."""
    digits = extract_digits(mention)
    is_international = mention.startswith("+") & ~digits.rlike("^1[0-9]{10}$")
    return (
        when(
            kind == "phone",
            when(is_international, concat(lit("+"), digits)).otherwise(
                right(digits, lit(10))
            ),
        )
        .when(kind.isin("card", "social_security"), digits)
        .when(kind == "email", F.lower(mention))
        .otherwise(mention)
    )


def _apply_mention_format(
    kind: Column, mention: Column, value: Column, surrogate: Column
) -> Column:
    """Format the surrogate with the mention's separators, trunk prefix and capitalisation."""
    prefix = left(
        extract_digits(mention),
        length(extract_digits(mention)) - length(extract_digits(value)),
    )
    numeric = _interleave(
        split(mention, "[0-9]"),
        split_characters(concat(prefix, extract_digits(surrogate))),
    )
    case_matched = array_join(
        zip_with(split_characters(mention), split_characters(surrogate), _match_case),
        "",
    )
    formatted = when(kind.isin("phone", "card", "social_security"), numeric).when(
        kind == "email", case_matched
    )
    return formatted.otherwise(surrogate)


def _apply_surrogates(found: Column) -> Column:
    text = col("text")
    replacements = found["pieces"]
    new_text = _interleave(
        detection.split_around_mentions(text, found["has_names"]),
        replacements["surrogate"],
    )
    entities = F.filter(
        replacements, lambda replacement: replacement["kind"].isNotNull()
    )
    output_entities = coalesce(
        transform(entities, lambda entity: entity.dropFields("place")), array()
    )
    return struct(
        when(found.isNull(), text).otherwise(new_text).alias("surrogate_text"),
        output_entities.alias("entities"),
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Add `surrogate_text`, the text with PII replaced, and its `entities` (`kind`, `surrogate`).

    Anyone with the `key` or access to this job's query plans can test guesses about the original values. The
    same key produces the same surrogates in any corpus, except where a collision is resolved.

    Texts without entities, including null and empty texts, are unchanged and get an empty list. Identical texts
    get identical results regardless of id. Other columns pass through, and empty input gives an empty result.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    text, names, kind, mention = map(col, ("text", "names", "kind", "mention"))
    with_names = docs.select(
        "doc_id",
        document_key().alias("doc_key"),
        text,
        detection.extract_person_names(text).alias("names"),
    )
    with_matches = with_names.withColumns(
        {"has_names": size(names) > 0, "matches": detection.find_mentions(text, names)}
    )
    doc_columns = ["doc_id", "doc_key", "has_names"]
    # A non-outer explode would make Spark evaluate the regexes again to filter out texts with no match.
    mentions = with_matches.select(
        *doc_columns, posexplode_outer("matches").alias("place", "match")
    ).filter("place >= 0")
    mentions = materialise_and_free_shuffles(
        mentions.select(*doc_columns, "place", "match.*").withColumn(
            "value", _normalise_mention(kind, mention)
        )
    )

    entities = mentions.filter(kind.isNotNull())
    non_entities = mentions.filter(kind.isNull())
    replaced = entities.join(assign_surrogates(entities, key), ["kind", "value"])
    replaced = replaced.withColumn(
        "surrogate",
        _apply_mention_format(kind, mention, col("value"), col("surrogate")),
    )
    replacements = sort_array(collect_set(struct("place", "kind", "surrogate"))).alias(
        "pieces"
    )
    by_document = (
        replaced.unionByName(non_entities.withColumn("surrogate", mention))
        .groupBy(*doc_columns)
        .agg(replacements)
    )
    return join_results(
        docs, materialise_and_free_shuffles(by_document), _apply_surrogates, sparse=True
    )
