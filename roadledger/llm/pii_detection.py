"""PII detection using Spark SQL regular expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_join,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Hannah Helen "
        "Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary María Monika "
        "Nathalie Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David Edward François George Hans Henry "
        "Jacques James Javier John Joseph José Juan Jürgen Klaus Louis Lucas Luis Manuel Matthew Michael Miguel "
        "Nicolas Pablo Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ειρήνη Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
LISTED_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
TITLES = "Dr Frau Herr Madame Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra Srta".split()
# Access keys with these prefixes are detected without a preceding keyword.
KEY_PREFIX = "AKIA|ASIA|gh[opsu]_|sk_live_|xox[bp]-"

# Issuer (IIN) prefixes of the major card networks.
_CARD_ISSUER = "(?=2[2-7]|3[04-8]|4|5[1-5]|6011|6[245])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# Every quantifier that can fail is bounded, so matching time is linear in the text length.
_FORMATS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{M}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{M}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip_address": rf"(?=[0-9])(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.[0-9])",
    "card": _CARD_ISSUER
    + r"[0-9]{4}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})",
    "social_security": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|\+[1-9](?:[ .()-]{0,2}[0-9]){7,14}"
    ),
}
_SECRET = (
    r"(?=[\w+/-]{16})"
    rf"(?:(?={KEY_PREFIX})|(?<=(?i:token|secret|password|key)[\"']? ?[:=] ?[\"']?|Bearer ))[\w+/-]++"
)
_CAPITALISED_WORD = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}"


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{pattern})(?![\p{{L}}\p{{N}}_])"


_STRUCTURED_PII = "|".join([*_FORMATS.values(), _SECRET])
_ENTITY = _with_word_boundaries(_STRUCTURED_PII)
_ENTITY_OR_CAPITALISED = _with_word_boundaries(
    f"({_STRUCTURED_PII})|({_CAPITALISED_WORD})"
)
_PERSON = _with_word_boundaries(
    rf"(?=\p{{Lu}})(?:(?:{'|'.join(TITLES)})\.?|(?=\p{{L}}{{1,30}}+[ -]\p{{Lu}})(?:{'|'.join(LISTED_NAMES)}))"
    rf"(?:[ -](?:\p{{Lu}}\. |(?:Dr|Prof)\. ){{0,2}}{_CAPITALISED_WORD}){{1,3}}"
)


def split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(split_characters(reverse(digits)), luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _mention_struct(text: Column, kind: Column) -> Column:
    return struct(text.alias("mention"), kind.alias("kind"))


def _classify_structured_mention(mention: Column) -> Column:
    kind = lit("secret")
    for name, pattern in reversed(_FORMATS.items()):
        is_valid = (
            luhn_remainder(extract_digits(mention)) == 0
            if name == "card"
            else lit(True)
        )
        kind = when(mention.rlike(f"^(?:{pattern})$"), when(is_valid, name)).otherwise(
            kind
        )
    return _mention_struct(mention, kind)


def extract_person_names(text: Column) -> Column:
    """Extract the distinct parts of person names that follow a title or start with a listed given name."""
    full_names = array_join(regexp_extract_all(text, lit(_PERSON), 0), " ")
    return array_except(
        regexp_extract_all(full_names, lit(_CAPITALISED_WORD), 0), lit(TITLES)
    )


def find_mentions(text: Column, names: Column) -> Column:
    """Return candidate PII entities in text order as (`mention`, `kind`) structs, with a null `kind` for non-PII.

    Kinds are `email`, `ip_address`, `card`, `social_security`, `phone`, `secret` and `name`. Every occurrence
    of a word in `names` counts as an entity, so standalone surnames are also detected.
    """

    def classify_match(entity: Column, word: Column) -> Column:
        name_mention = _mention_struct(word, when(array_contains(names, word), "name"))
        return when(word == "", _classify_structured_mention(entity)).otherwise(
            name_mention
        )

    entities, words = (
        regexp_extract_all(text, lit(_ENTITY_OR_CAPITALISED), group) for group in (1, 2)
    )
    structured_mentions = transform(
        regexp_extract_all(text, lit(_ENTITY), 0), _classify_structured_mention
    )
    return when(size(names) > 0, zip_with(entities, words, classify_match)).otherwise(
        structured_mentions
    )


def split_around_mentions(text: Column, has_names: Column) -> Column:
    """Return the text segments before, between and after the mentions returned by `find_mentions`."""
    return when(has_names, split(text, _ENTITY_OR_CAPITALISED)).otherwise(
        split(text, _ENTITY)
    )
