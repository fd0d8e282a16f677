"""PII entity types, with their detection patterns and surrogate generators.

All logic is built from column expressions. Each mention is normalized to an identity that is shared
by all its formatting variants. A surrogate is generated per identity, then formatted to match each
mention.
"""

import hashlib
import hmac
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    format_string,
    left,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    size,
    split,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from batchbook.llm.personal_names import (
    ALPHABETS,
    DIGIT_ALPHABET,
    GENDERED_SUFFIXES,
    GIVEN_NAME_SUFFIXES,
    GIVEN_NAMES,
    LATIN_ALPHABETS,
    NAME_PARTICLES,
)

# Scripts that put no space before a number or a foreign word: Thai through Myanmar, Khmer and CJK.
# Their letters are not treated as part of the adjacent word.
UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u109F\u1780-\u17FF\u2E80-\uD7FF\uF900-\uFAFF\uFF66-\uFFDC"
)
UNSPACED_LETTER = rf"[{UNSPACED_SCRIPT_RANGES}&&\p{{L}}]"
LETTER = rf"[\p{{L}}&&[^{UNSPACED_SCRIPT_RANGES}]]"
ALPHANUMERIC = rf"[\p{{L}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]"
WORD_START = f"(?<![a-z])(?<!{ALPHANUMERIC})"
WORD_END = f"(?!{ALPHANUMERIC})"
CAPITALIZED_WORD = rf"\p{{Lu}}(?:['’]\p{{Lu}})?[\p{{M}}{LETTER}]++"
EMAIL_PATTERN = (
    rf"(?:[_{ALPHANUMERIC}][._%+\-{ALPHANUMERIC}]{{0,127}}+|{UNSPACED_LETTER}{{1,8}}+)@"
    rf"(?:(?:[\-{ALPHANUMERIC}]{{1,63}}+|{UNSPACED_LETTER}{{1,63}}+)\.){{1,8}}"
    rf"(?:{LETTER}{{2,24}}|(?<={UNSPACED_LETTER}\.){UNSPACED_LETTER}{{2}})"
)
IPV4_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}{0,30}+"
HEX_ALPHABETS = [(digits, digits) for digits in ("0123456789", "abcdef")]
GENDERED_SUFFIX_PATTERN = f"(?<=...)(?:{'|'.join(GENDERED_SUFFIXES)})$"
KNOWN_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]

NAME_PARTICLE = rf"\b(?i:{'|'.join(NAME_PARTICLES)}) "

# Country codes by IBAN length. Account numbers in these countries may have letters in any position.
IBAN_COUNTRIES_BY_LENGTH = {
    18: "NL",
    21: "CH LI LV",
    22: "BG BH GB IE",
    23: "GI",
    24: "AD MD PK RO SA",
    26: "TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY LB",
    29: "BR QA UA",
    30: "JO KW",
    31: "MT",
}
ALPHANUMERIC_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)

# Street designators in English, German, French and Spanish. These are preserved in the surrogate.
STREET_EN = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd)"
STREET_DE = r"(?:straße|strasse|gasse|allee)"
STREET_FR = rf"(?:[Rr]ue|avenue|boulevard|impasse) (?:des |{NAME_PARTICLE}){{0,2}}"
STREET_ES = rf"(?:[Cc]alle|[Aa]venida|[Pp]aseo) (?:{NAME_PARTICLE}){{0,2}}"
STREET_DESIGNATOR = (
    rf"\b{STREET_EN}$|{STREET_DE}(?= \d)|(?<=[\d,] ){STREET_FR}|^{STREET_ES}"
)
STREET_NAME = rf"{NAME_WORD}(?:[ -]{NAME_WORD}){{0,2}}"
HOUSE_NUMBER = r"[1-9]\d{0,4}+[A-Da-d]?"

# Most words are letters only and followed by another word. Only names and Spanish street addresses
# start that way, so this single check lets such words skip all the other patterns.
PLAIN_WORD = rf"(?!{STREET_ES})\p{{LC}}++[,.]?\s\p{{L}}"

# Word-based surrogates get longer after every this many collisions. Numeric ones keep their length.
ATTEMPTS_PER_WIDTH = 8


class SurrogateSampler(NamedTuple):
    """Deterministic sampler for one attempt at an identity's surrogate, seeded by a secret key."""

    key: bytes
    identity: Column
    attempt: Column
    gender: Column

    @property
    def widening(self) -> Column:
        """Number of times the surrogate may be padded on this attempt."""
        return floor(self.attempt / ATTEMPTS_PER_WIDTH).cast("int")

    def seed(self, value: Column) -> Column:
        """Return the HMAC-SHA-256 of the attempt number and the value."""
        key_block = hashlib.sha256(self.key).digest().ljust(64, b"\0")
        inner_key, outer_key = (
            lit(bytes(byte ^ pad for byte in key_block)) for pad in (0x36, 0x5C)
        )
        message = concat_ws(":", self.attempt.cast("string"), value).cast("binary")
        return sha2(
            concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256
        )

    def redrawn(
        self,
        text: Column,
        padding: Column | str = "",
        seed_value: Column | None = None,
        alphabets: Sequence[tuple[str, str]] = ALPHABETS,
    ) -> Column:
        """Left-pad the text `widening` times, then resample each letter and digit from its alphabet.

        Characters not covered by ``alphabets`` are sampled from the identity's own characters.
        """
        characters = _split_characters(
            concat(repeat(lit(padding), self.widening), text)
        )
        seed = self.seed(self.identity if seed_value is None else seed_value)

        def resample(character: Column, hash_value: Column) -> Column:
            alphabet_cases = [
                when(character.rlike(f"[{members}]"), choices)
                for members, choices in alphabets
            ]
            sampled = _given(
                coalesce(*alphabet_cases, _normalize_mention(self.identity)),
                lambda letters: substr(
                    letters, pmod(hash_value, F.length(letters)) + 1, lit(1)
                ),
            )
            return when(_is_alphanumeric(character), sampled).otherwise(character)

        return array_join(
            zip_with(characters, _hash_positions(seed, characters), resample), ""
        )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _is_alphanumeric(character: Column) -> Column:
    return character.rlike(r"[\p{L}\p{N}]")


def _hash_positions(seed: Column, elements: Column) -> Column:
    seeds = array_repeat(seed, size(elements))
    return transform(seeds, lambda x, i: xxhash64(x, i))


def _normalize_mention(mention: Column) -> Column:
    return lower(regexp_replace(mention, r"[^\p{L}\p{N}]", ""))


def _match_case(mention: Column, surrogate: Column) -> Column:
    capitalized = concat(upper(left(surrogate, lit(1))), substr(surrogate, lit(2)))
    return (
        when(mention == lower(mention), surrogate)
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(capitalized)
    )


def _match_format(mention: Column, surrogate: Column) -> Column:
    """Apply the mention's separators and case to the surrogate's letters and digits."""

    def substitute(character: Column, index: Column) -> Column:
        surrogate_pos = F.length(_normalize_mention(left(mention, index + 1)))
        replacement = substr(surrogate, surrogate_pos, lit(1))
        is_upper = character != lower(character)
        return when(is_upper, upper(replacement)).when(
            _is_alphanumeric(character), replacement
        )

    formatted = transform(
        _split_characters(mention), lambda char, i: coalesce(substitute(char, i), char)
    )
    remainder = substr(surrogate, F.length(_normalize_mention(mention)) + 1)
    return _match_case(mention, concat(array_join(formatted, ""), remainder))


def _generate_email(draw: SurrogateSampler) -> Column:
    tld = regexp_extract(draw.identity, r"\.[^.]+$", 0)
    return concat(
        draw.redrawn(regexp_replace(draw.identity, r"\.[^.]+$", ""), "b"), tld
    )


def _dialling_prefix(mention: Column) -> Column:
    """Extract the country code or the trunk prefix zero."""
    prefix_pattern = r"^(?:\+\d{1,3}(?=\D|\d{10}$)|\+\d\d?|1(?=[ .-])|0(?=\d+ ))"
    return regexp_extract(mention, prefix_pattern, 0)


def _subscriber_number(mention: Column) -> Column:
    return substr(mention, F.length(_dialling_prefix(mention)) + 1)


def _generate_digits(draw: SurrogateSampler) -> Column:
    return draw.redrawn(draw.identity, alphabets=[DIGIT_ALPHABET])


def _append_luhn_digit(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        _split_characters(reverse(digits)).cast("array<int>"),
        lambda digit, i: when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _is_card_number(mention: Column) -> Column:
    """Accept grouped digits even if mistyped; require a valid Luhn check digit for ungrouped ones."""
    passes_luhn = _append_luhn_digit(left(mention, F.length(mention) - 1)) == mention
    return when(mention.rlike(r"\D"), True).otherwise(passes_luhn)


def _generate_card_number(draw: SurrogateSampler) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""
    middle = substr(draw.identity, lit(2), F.length(draw.identity) - 2)
    payload = concat(
        left(draw.identity, lit(1)), draw.redrawn(middle, alphabets=[DIGIT_ALPHABET])
    )
    return _given(payload, _append_luhn_digit)


def _generate_iban(draw: SurrogateSampler) -> Column:
    """Generate an IBAN with the same country code, a new account and valid mod-97 check digits."""
    country = left(draw.identity, lit(2))

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    def with_check_digits(account: Column) -> Column:
        rotated = _split_characters(concat(account, country, lit("00")))
        remainder = aggregate(rotated, lit(0), update_remainder)
        return format_string("%s%02d%s", country, 98 - remainder, account)

    account = draw.redrawn(
        substr(draw.identity, lit(5)), alphabets=[DIGIT_ALPHABET, *LATIN_ALPHABETS]
    )
    return _given(account, with_check_digits)


def _generate_ipv4(draw: SurrogateSampler) -> Column:
    """Generate an IPv4 address that preserves the number of digits in each octet."""

    def generate_octet(original: Column, hash_value: Column) -> Column:
        magnitude = F.length(original) - 1
        lower_bound = lit([1, 10, 100])[magnitude]
        range_size = lit([9, 90, 155])[magnitude]
        return (lower_bound + pmod(hash_value, range_size)).cast("string")

    octets = split(draw.identity, r"\.")
    return array_join(
        zip_with(
            octets, _hash_positions(draw.seed(draw.identity), octets), generate_octet
        ),
        ".",
    )


def _generate_address(draw: SurrogateSampler) -> Column:
    """Generate a street name and a house number with no leading zero."""
    return regexp_replace(draw.redrawn(draw.identity, "b"), r"(?<!\d)0", "1")


def _mask_street_designator(mention: Column) -> Column:
    return regexp_replace(mention, STREET_DESIGNATOR, "#")


def _match_address_format(mention: Column, surrogate: Column) -> Column:
    formatted = _given(
        _mask_street_designator(mention),
        lambda masked: _match_format(masked, surrogate),
    )
    return replace(formatted, lit("#"), regexp_extract(mention, STREET_DESIGNATOR, 0))


def _generate_name(draw: SurrogateSampler) -> Column:
    """Generate a name with a new stem and the original suffix.

    For a given name of known gender, early attempts sample from `GIVEN_NAMES` instead.
    """
    stem = regexp_replace(draw.identity, GENDERED_SUFFIX_PATTERN, "")
    name_cases, suffix_cases = [], []
    for (script, gender), names in GIVEN_NAMES.items():
        is_match = (draw.gender == gender) & draw.identity.rlike(rf"^\p{{Is{script}}}")
        name_cases.append(
            when(is_match & (draw.widening == 0), lit(" ".join(names.lower().split())))
        )
        suffix_cases.append(when(is_match, GIVEN_NAME_SUFFIXES[script, gender]))
    hash_value = xxhash64(draw.seed(draw.identity))
    sampled_name = _given(
        split(coalesce(*name_cases), " "),
        lambda names: names[pmod(hash_value, size(names))],
    )
    suffix = coalesce(
        *suffix_cases, regexp_extract(draw.identity, GENDERED_SUFFIX_PATTERN, 0)
    )
    return coalesce(
        sampled_name, concat(draw.redrawn(stem, _syllable_template(stem), stem), suffix)
    )


def _syllable_template(word: Column) -> Column:
    return when(word.rlike(r"^\p{IsLatin}"), "ba").otherwise(left(word, lit(2)))


def _given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


class EntityType(NamedTuple):
    """A PII entity type. Its pattern is tried at the start of every word except a `PLAIN_WORD`."""

    name: str
    pattern: str
    surrogate: Callable[[SurrogateSampler], Column] = _generate_digits
    identity: Callable[[Column], Column] = _normalize_mention
    dress: Callable[[Column, Column], Column] = _match_format
    is_valid: Callable[[Column], Column] = lambda mention: lit(True)


# Order matters: a mention is assigned the first entity type that matches.
STRUCTURED_ENTITY_TYPES = (
    EntityType(
        "email",
        EMAIL_PATTERN,
        _generate_email,
        lower,
        _match_case,
    ),
    EntityType(
        "ipv4",
        rf"(?<!\d\.){IPV4_OCTET}(?:\.{IPV4_OCTET}){{3}}(?!\.\d)",
        _generate_ipv4,
        lower,
        _match_case,
    ),
    EntityType(
        "ipv6",
        r"(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}"
        r"|\p{XDigit}{4}(?::\p{XDigit}{1,4}+){0,5}:(?::\p{XDigit}{1,4}+){1,6}",
        lambda draw: draw.redrawn(draw.identity, alphabets=HEX_ALPHABETS),
    ),
    EntityType(
        "mac_address",
        r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}",
        lambda draw: draw.redrawn(draw.identity, alphabets=HEX_ALPHABETS),
    ),
    EntityType(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{ALPHANUMERIC_IBAN})"
        r"|[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        _generate_iban,
    ),
    EntityType(
        "card",
        r"(?<!\d\.)(?:\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}|\d{16}|3\d{13,14})",
        _generate_card_number,
        is_valid=_is_card_number,
    ),
    EntityType("social_security", r"\d{3}-\d\d-\d{4}"),
    EntityType(
        "phone",
        r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+(?=(?:[ ().-]{0,2}\d){8})\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,13}"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /]\d{3,4} ?\d{4}"
        r"|(?=\d)(?<!\d[ .,])(?:1 )?[2-9]\d\d [2-9]\d\d[ -]\d{4}(?![ .,]\d)",
        identity=lambda mention: _normalize_mention(_subscriber_number(mention)),
        dress=lambda mention, surrogate: concat(
            _dialling_prefix(mention),
            _match_format(_subscriber_number(mention), surrogate),
        ),
    ),
    EntityType(
        "street_address",
        rf"{HOUSE_NUMBER}(?: {STREET_NAME} {STREET_EN}|,? {STREET_FR}{STREET_NAME})"
        rf"|(?:\p{{Lu}}\p{{Ll}}{{2,30}}{STREET_DE}|{STREET_ES}{STREET_NAME},?) {HOUSE_NUMBER}",
        _generate_address,
        lambda mention: _normalize_mention(_mask_street_designator(mention)),
        _match_address_format,
    ),
)
NAME_ENTITY_TYPE = EntityType(
    "name", CAPITALIZED_WORD, _generate_name, lower, _match_case
)
ENTITY_TYPES = (NAME_ENTITY_TYPE, *STRUCTURED_ENTITY_TYPES)

_ANY_STRUCTURED = f"(?!{PLAIN_WORD})(?:{'|'.join(entity.pattern for entity in STRUCTURED_ENTITY_TYPES)})"
STRUCTURED_PII_PATTERN = f"{WORD_START}{_ANY_STRUCTURED}{WORD_END}"

# Every structured mention contains one of these characters and never spans multiple lines.
STRUCTURED_PII_PREFILTER = r"[\d@:]"

# Matches any candidate mention. A regex alone cannot tell which capitalized words are names.
CANDIDATE_MENTION_PATTERN = (
    f"{WORD_START}(?:{_ANY_STRUCTURED}|{CAPITALIZED_WORD}){WORD_END}"
)


def filter_matching_lines(text: Column, prefilter: str) -> Column:
    """Keep only lines that match a cheap prefilter, so an expensive regex can skip the rest."""
    return array_join(
        F.filter(split(text, "\n"), lambda line: line.rlike(prefilter)), "\n"
    )


def has_structured_pii(text: Column) -> Column:
    """Return whether the text contains a pattern match for any of the `STRUCTURED_ENTITY_TYPES`."""
    return filter_matching_lines(text, STRUCTURED_PII_PREFILTER).rlike(
        STRUCTURED_PII_PATTERN
    )


def classify_mention(candidate: Column) -> Column:
    """Return the entity type name of a `CANDIDATE_MENTION_PATTERN` match, or null if it is invalid."""
    type_cases = [
        when(
            candidate.rlike(f"^(?:{entity.pattern})$"),
            when(entity.is_valid(candidate), entity.name),
        )
        for entity in ENTITY_TYPES
    ]
    return coalesce(*type_cases)


def dispatch_by_entity_type(
    type_name: Column, build_expr: Callable[[EntityType], Column]
) -> Column:
    """Return the result of ``build_expr`` for the entity type named by ``type_name``."""
    return coalesce(
        *[when(type_name == entity.name, build_expr(entity)) for entity in ENTITY_TYPES]
    )


def build_given_name_mapping(key: bytes) -> Column:
    """Map each known given name to the next of the same gender and script, in cyclic HMAC order."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = names.lower().split()
        shuffled.sort(key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        mapping |= zip(shuffled, shuffled[1:] + shuffled[:1])
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
