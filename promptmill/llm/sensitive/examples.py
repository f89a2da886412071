"""Labelled training examples for the default detectors. All values are randomly generated; none is real."""

from collections.abc import Callable
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from promptmill.llm.filler import (
    random_ascii_word,
    characters,
    fill_random_digits,
    random_word,
    words,
)
from promptmill.llm.sensitive.detection import LabelledText, Span
from promptmill.llm.sensitive.personal_patterns import iban_remainder, passes_luhn

# (kind, value, template): kind is None for non-sensitive values, and ``{}`` in the template marks the value's position.
Mention = tuple[str | None, str, str]

_ALPHANUMERIC = ascii_letters + digits
_BASE64 = _ALPHANUMERIC + "+/"
_HEX = digits + "abcdef"
_ASSIGNMENT_TEMPLATES = (
    "%s={}",
    "%s = {}",
    '%s = "{}"',
    "%s='{}'",
    "%s: {}",
    '"%s": "{}",',
    "%s => '{}';",
)
_SECRET_NAMES = (
    "password passwd pwd db_pass secret client_secret secret_key token auth_token access_token api_key apiKey "
    "access_key private_key credential passphrase"
).split()
_NON_SECRET_NAMES = "id uuid request_id commit sha256 md5 checksum digest etag version file image trace build".split()
_TOKEN_PREFIXES = (
    "ghp_ gho_ glpat- xoxb- xoxp- sk_live_ sk- AIza hf_ npm_ pypi- SG. eyJ".split()
)


def generate_secret_examples(count: int, seed: int = 0) -> list[LabelledText]:
    chance = Random(seed)
    return [_text(chance, _random_secret_mention, 1) for _ in range(count)]


def generate_personal_data_examples(count: int, seed: int = 0) -> list[LabelledText]:
    chance = Random(seed)
    return [
        _text(chance, _random_personal_mention, chance.choice([1, 1, 2]))
        for _ in range(count)
    ]


def _text(
    chance: Random, generate_mention: Callable[[Random], Mention], n_mentions: int
) -> LabelledText:
    sep = chance.choice([" ", " ", " ", " ", "\n", ". ", ", ", " | ", "!! "])
    text = words(chance, 1, 9) + sep if chance.random() < 0.9 else ""
    spans = []
    for _ in range(n_mentions):
        kind, value, template = generate_mention(chance)
        if kind:
            start = len(text) + template.index("{}")
            spans.append(Span(kind, start, start + len(value)))
        text += (
            template.replace("{}", value)
            + sep
            + (words(chance, 1, 6) + " " if chance.random() < 0.7 else "")
        )
    return text.rstrip(), spans


def _random_secret_mention(chance: Random) -> Mention:
    pick = chance.choice
    assignment = pick(_ASSIGNMENT_TEMPLATES) % pick([str, str, str.upper])(
        pick(_SECRET_NAMES)
    )
    url = f"{pick(['postgres', 'https', 'mysql', 'redis'])}://{random_ascii_word(chance)}:{{}}@{random_ascii_word(chance)}.example"
    secret_template = pick(
        [assignment] * 4
        + [
            "Authorization: Bearer {}",
            "the API key is {}",
            "with the token {}",
            "secret {}",
        ]
    )
    non_secret_assignment = pick(_ASSIGNMENT_TEMPLATES) % pick(_NON_SECRET_NAMES)
    random_string = characters(
        chance, pick([_HEX, _ALPHANUMERIC, _BASE64, ascii_uppercase + digits]), 16, 70
    )
    uuid = "-".join(characters(chance, _HEX, size) for size in (8, 4, 4, 4, 12))
    match chance.randrange(16):
        case 0 | 1 | 2:
            return (
                "token",
                pick([random_string, random_string, random_string, uuid]),
                secret_template,
            )
        case 3 | 4:
            prefixed_token = pick(_TOKEN_PREFIXES) + characters(
                chance, _ALPHANUMERIC, 20, 40
            )
            aws_access_key = "AKIA" + characters(chance, ascii_uppercase + digits, 16)
            return (
                "token",
                pick([prefixed_token] * 7 + [aws_access_key]),
                pick(["{}", "{}", '"{}"', secret_template]),
            )
        case 5 | 6:
            weak_password = pick([str, str.title])(
                random_ascii_word(chance)
            ) + characters(chance, digits + "!#$", 2, 5)
            password = pick(
                [weak_password, characters(chance, _ALPHANUMERIC + "!#$%&*", 8, 20)]
            )
            return "credential", password, pick([assignment, assignment, url])
        case 7:
            pem_label = pick(["PRIVATE KEY", "RSA PRIVATE KEY", "OPENSSH PRIVATE KEY"])
            pem_body = "\n".join(
                characters(chance, _BASE64, 64) for _ in range(chance.randint(1, 2))
            )
            return (
                "key_block",
                f"-----BEGIN {pem_label}-----\n{pem_body}\n-----END {pem_label}-----",
                "{}",
            )
        case 8 | 9 | 10:
            template = pick(
                [non_secret_assignment] * 4
                + [
                    "commit {}",
                    "checksum {}",
                    "image/png;base64,{}",
                    "request {}",
                    "?v={}",
                ]
            )
            return (
                None,
                pick([random_string, random_string, random_string, uuid]),
                template,
            )
        case 11 | 12:
            return (
                None,
                _random_placeholder(chance),
                pick([assignment, assignment, assignment, url]),
            )
        case _:
            return (
                None,
                pick([_random_identifier(chance)] * 6 + [uuid]),
                pick(["{}", "{}", '"{}"', "{}()", non_secret_assignment]),
            )


def _random_placeholder(chance: Random) -> str:
    name = chance.choice(_SECRET_NAMES)
    references = [
        f"${{{name.upper()}}}",
        f"${name.upper()}",
        f"<your-{name}>",
        f"YOUR_{name.upper()}",
        f"self.{name}",
    ]
    code_snippets = [
        "os.environ[",
        f"get_{name}()",
        f"config.{name}",
        "required",
        "string",
        "undefined",
    ]
    return chance.choice(
        [*references, *code_snippets, chance.choice("x*X.") * chance.randint(6, 24)]
    )


def _random_identifier(chance: Random) -> str:
    parts = [random_ascii_word(chance) for _ in range(chance.randint(3, 5))]
    suffix = fill_random_digits(
        chance,
        chance.choice(["#", "##", "-#.#.#", "_20##", "-20##-0#-1#", "##.html", ".##"]),
    )
    camel_case = parts[0] + "".join(map(str.title, parts[1:]))
    joined = chance.choice("-_/.").join(parts) + suffix
    host = fill_random_digits(
        chance, f"{parts[0]}#.example.{chance.choice(['com', 'org'])}"
    )
    return chance.choice(
        [
            camel_case,
            camel_case + suffix,
            joined,
            joined.upper(),
            host,
            fill_random_digits(chance, "#" * 16),
        ]
    )


def _random_personal_mention(chance: Random) -> Mention:
    """Generate a personal data mention, or a hard negative with a similar format but a different context."""
    pick = chance.choice

    def random_number(*patterns: str) -> str:
        return fill_random_digits(chance, pick(patterns))

    def keyword_template(keywords: str) -> str:
        return pick(keywords.split(",")) + pick(
            [" {}", " {}", ": {}", " is {}", " ({})"]
        )

    phone_template = keyword_template(
        "call,call me on,phone,Tel.,mobile,fax,reach us at,my phone number,Telefon,contact"
    )
    reference_template = keyword_template(
        "order,order number,invoice,tracking number,serial,ISBN,ticket,ref,build,timestamp,part no.,item"
    )
    date = random_number(
        "19##-0#-1#", "20##-1#-2#", "1#.0#.19##", "#/2#/19##", "0#/1#/20##"
    )
    name = " ".join(
        random_ascii_word(chance).title() for _ in range(chance.randint(1, 2))
    )
    match chance.randrange(20):
        case 0:
            at, dot = pick(
                [("@", ".")] * 3
                + [(" [at] ", " [dot] "), ("(at)", "."), ("[at]", "[dot]")]
            )
            local_part = random_word(chance) + random_number("", ".##", "#")
            return (
                "email",
                f"{local_part}{at}{random_ascii_word(chance)}{random_number('', '#')}{dot}example",
                "{}",
            )
        case 1:
            groups = [characters(chance, _HEX, 1, 4) for _ in range(7)]
            ipv4 = ".".join(str(chance.randrange(256)) for _ in range(4))
            return (
                "ip",
                pick(
                    [
                        ipv4,
                        ipv4,
                        ":".join(["2001", *groups]),
                        "2001:db8::" + ":".join(groups[:2]),
                    ]
                ),
                "{}",
            )
        case 2 | 3:
            return (
                "card",
                _random_card_number(chance),
                pick(
                    [
                        "{}",
                        keyword_template("card,card number,Visa,paid with,credit card"),
                    ]
                ),
            )
        case 4 | 5:
            formats = (
                "+1 (###) ###-####",
                "+## ## #### ####",
                "+###########",
                "(###) ###-####",
                "###-###-####",
            )
            return (
                "phone",
                random_number(*formats, "0# ## ## ## ##", "###.###.####"),
                pick(["{}", phone_template]),
            )
        case 6:
            return (
                "phone",
                random_number(
                    "##########",
                    "###-####",
                    "0### #######",
                    "0## #### ####",
                    "### ### ####",
                ),
                phone_template,
            )
        case 7:
            value, template = random_number(
                "###-##-####", "#########", "### ## ####"
            ), keyword_template("SSN,social security number,taxpayer")
            return (
                "national_id",
                value,
                pick([template, "{}"]) if "-" in value else template,
            )
        case 8:
            return (
                "iban",
                _random_iban(chance),
                pick(["{}", keyword_template("IBAN,account,transfer to")]),
            )
        case 9:
            return (
                "birth_date",
                date,
                keyword_template("born,born on,date of birth,DOB,my birthday"),
            )
        case 10:
            return (
                "address",
                f"{random_number('#', '##', '###', '####')} {name} {pick(['Street', 'Ave', 'Road'])}",
                "{}",
            )
        case 11:
            return (
                "name",
                name,
                pick(
                    [
                        "Mr. {},",
                        "Mrs {},",
                        "Dr. {},",
                        "Dear {},",
                        "my name is {},",
                        "Name: {},",
                    ]
                ),
            )
        case 12 | 13:
            digits_only = "#" * pick([chance.randint(7, 19), 16])
            return (
                None,
                random_number(
                    digits_only,
                    digits_only,
                    digits_only,
                    "###-#######",
                    "978-#-###-#####-#",
                    "###-####",
                ),
                reference_template,
            )
        case 14:
            return (
                None,
                date,
                pick(["{}", keyword_template("published,updated,due,posted on,since")]),
            )
        case 15:
            amount = random_number(
                "#" * chance.randint(7, 12),
                "#.###.###",
                "## ### ###",
                "#####.##",
                "#.#########",
            )
            return (
                None,
                amount,
                pick(
                    [
                        "{}",
                        "{} bytes",
                        "{} EUR",
                        keyword_template("total,population,price"),
                    ]
                ),
            )
        case 16:
            cell_formats = pick(
                [("#", "##", "###"), ("#.#", "##.##"), ("19##", "20##")]
            )
            return (
                None,
                " ".join(
                    random_number(*cell_formats) for _ in range(chance.randint(2, 6))
                ),
                "{}",
            )
        case 17:
            return (
                None,
                random_number(
                    "1#:##:##",
                    "19##-20##",
                    "#.##.#.####",
                    "20##-0#-1# 1#:0#",
                    "AB" + "#" * 14,
                ),
                "{}",
            )
        case 18:
            return (
                None,
                pick(["Customer", "Sir", "Team", "All", "Reader", "Friends"]),
                "Dear {},",
            )
        case _:
            return (
                None,
                f"{random_ascii_word(chance)}@{random_number('#x.png', '#x.jpg', '#.#.#', '#.##.#')}",
                "{}",
            )


def _random_card_number(chance: Random) -> str:
    """Generate a card number. Some 16-digit numbers fail the Luhn check, as mistyped ones are still personal data."""
    pattern = chance.choice(
        [
            "#" * 16,
            "#" * 16,
            "4### #### #### ####",
            "5###-####-####-####",
            "3### ###### #####",
        ]
    )
    number = fill_random_digits(chance, pattern)
    if pattern[0] != "3" and chance.random() < 0.4:
        return number
    return next(
        number[:-1] + digit for digit in digits if passes_luhn(number[:-1] + digit)
    )


def _random_iban(chance: Random) -> str:
    country = chance.choice(["DE", "FR", "ES", "GB", "NL"])
    account = characters(chance, digits, 14, 23)
    iban = f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
    return chance.choice(["", " "]).join(
        iban[start : start + 4] for start in range(0, len(iban), 4)
    )
