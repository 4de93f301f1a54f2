"""Patterns for candidate PII spans, and the weak labelers that vote on each candidate.

Patterns are Java regular expressions, written to run in linear time without recursion. Conditions
are SQL expressions over a span's `value`, its `digits`, and the text just `before` and `after` it.
"""

from __future__ import annotations

from typing import NamedTuple


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common English, French, German and Spanish names, plus other keyword lists.
GIVEN_NAMES = _any_of(
    "Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David"
    " Elizabeth Emily Emma Francisco Hans Isabel James Jane Javier Jean Jennifer Jessica John José"
    " Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía Luis Manuel Maria María"
    " Marie Mark Mary Michael Michel Monika Nathalie Patricia Paul Peter Philippe Pierre Richard"
    " Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
FAMILY_NAMES = _any_of(
    "Anderson Becker Bernard Brown Clark Davis Doe Dubois Dupont Durand Fernández Fischer Garcia"
    " García González Harris Hernández Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre Leroy"
    " López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt"
    " Schneider Schulz Smith Taylor Thompson Wagner Weber White Williams Wilson"
)
NON_PERSON_WORDS = _any_of(
    "Airport Avenue Bank Church City College Company Corporation County Foundation Hospital Hotel"
    " Inc Institute License Ltd Museum Park River Road School Station Street University"
)
SENTENCE_OPENERS = _any_of(
    "Ask Call Contact Dear Dr Email Frau Hello Herr Hi Mr Mrs Ms Thanks The"
)
STREET_TYPES = _any_of(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way"
)
TOP_LEVEL_DOMAINS = _any_of("com de edu es eu fr gov info io net org uk")
IBAN_COUNTRIES = _any_of("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE")
# The leading digits of the major card networks.
CARD_ISSUERS = _any_of("2[2-7] 3[4-8] 4 5[1-5] 6011 62 65")


def _matches(pattern: str, column: str = "value") -> str:
    return f"{column} RLIKE r'{pattern}'"


def _vote_for_or_against(condition: str) -> str:
    return f"if({condition}, 1, -1)"


def _vote_for(condition: str) -> str:
    return f"if({condition}, 1, 0)"


def _vote_against(condition: str) -> str:
    return f"if({condition}, -1, 0)"


def _preceded_by(cues: str, max_gap: int = 2) -> str:
    """Build a SQL predicate for a cue word before the span, with at most `max_gap` words between."""
    return _matches(
        rf"(?iU)\b{_any_of(cues)}\b(?:\W++\w++){{0,{max_gap}}}\W*+\z", "before"
    )


_LUHN = (
    "if(length(digits) > 19, false, aggregate(sequence(1, length(digits)), 0, (total, n) -> total"
    " + int(substr(if(n % 2 = 0, '0246813579', '0123456789'), int(substr(digits, -n, 1)) + 1, 1))"
    ") % 10 = 0)"
)
_VALID_OCTETS = r"forall(split(value, r'\.'), part -> coalesce(try_cast(part AS int) <= 255, false))"
_VALID_PHONE_LENGTH = "length(digits) BETWEEN 8 AND 15"
_MOD_97 = (
    "aggregate(split(replace(substr(value, 5) || left(value, 4), ' ', ''), ''), 0,"
    " (rest, sign) -> (rest * if(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97) = 1"
)


class PiiKind(NamedTuple):
    """A PII category. Its pattern is only applied to texts that pass the cheaper `hint` prefilter.

    A span that satisfies `certain` is PII regardless of the votes. `votes` maps each applicable
    labeler to a SQL expression that returns 1 for PII, -1 for not PII, or 0 to abstain.
    """

    hint: str
    pattern: str
    votes: dict[str, str]
    certain: str = "false"


_CARD_VOTES = {
    "format": _vote_for(
        _matches(r"^(?:\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|\d{4} ?\d{6} ?\d{5})$")
    ),
    "checksum": _vote_for_or_against(_LUHN),
    "listed_start": _vote_for_or_against(_matches(f"^{CARD_ISSUERS}")),
    "cue": _vote_for(
        _preceded_by("amex card carte karte kreditkarte mastercard tarjeta visa")
    ),
}
_EMAIL_VOTES = {
    "listed_end": _vote_for(_matches(rf"(?i)\b{TOP_LEVEL_DOMAINS}$")),
    "cue": _vote_for(_preceded_by("contact correo courriel email kontakt mail write")),
}
_PHONE_CUE = _vote_for(
    _preceded_by("call cell fax mobile phone tel telefon teléfono téléphone")
)

PII_KINDS = {
    "email": PiiKind(
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_VOTES,
        certain="true",
    ),
    "ip": PiiKind(
        "has_digit",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        {
            "checksum": _vote_for_or_against(_VALID_OCTETS),
            "cue": _vote_for(_preceded_by("address client host ip")),
        },
        certain=_VALID_OCTETS,
    ),
    "card": PiiKind(
        "has_digit",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _CARD_VOTES,
        certain=f"length(digits) >= 16 AND {_LUHN}",
    ),
    "phone": PiiKind(
        "contains(text, '+')",
        r"\+[0-9][ ().0-9-]+[0-9]",
        {"format": _vote_for_or_against(_VALID_PHONE_LENGTH), "cue": _PHONE_CUE},
        certain=_VALID_PHONE_LENGTH,
    ),
    # Catch card numbers adjacent to other numbers, which the "card" pattern matches as one number.
    "listed_card": PiiKind(
        "has_digit", r"\d(?<!\d\d)\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)", _CARD_VOTES
    ),
    "local_phone": PiiKind(
        "has_digit",
        r"(?=[(\d])(?<!\d)"
        r"(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ ./-]?\d){8,9})(?!\d)",
        {
            "format": _vote_for(
                _matches(r"^(?:(?:\(\d+\) ?|\d+-)\d{3}-\d{4}|0\d(?: \d\d){4})$")
            ),
            "cue": _PHONE_CUE,
        },
    ),
    "spelled_email": PiiKind(
        "contains(text, '[at') OR contains(text, '(at') OR contains(text, ' at ')",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++",
        {"format": _vote_for(_matches(r"[\[(]at")), **_EMAIL_VOTES},
    ),
    "national_id": PiiKind(
        "has_digit",
        r"\d(?<!\d\d)\d\d-\d\d-\d{4}(?!\d)",
        {
            "format": _vote_for_or_against(
                _matches(r"^(?!000|666|9)\d+-(?!00)\d+-(?!0000)")
            ),
            "cue": _vote_for(_preceded_by("security ssn taxpayer")),
        },
    ),
    "iban": PiiKind(
        "has_digit",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?",
        {
            "checksum": _vote_for_or_against(_MOD_97),
            "listed_start": _vote_for_or_against(_matches(f"^{IBAN_COUNTRIES}")),
            "cue": _vote_for(_preceded_by("account compte cuenta iban konto")),
        },
    ),
    "birth_date": PiiKind(
        "has_digit",
        r"\d(?<!\d\d)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\d)",
        {
            "cue": _vote_for(
                _preceded_by("birth birthday born dob geboren nacida nacido né née")
            )
        },
    ),
    "address": PiiKind(
        "has_digit",
        r"\d(?<![\d.-]\d)\d{0,4}(?: \p{Lu}\p{Ll}++){2,3}",
        {
            "listed_end": _vote_for(_matches(f" {STREET_TYPES}$")),
            "cue": _vote_for(_preceded_by("address live lives resides ship")),
        },
    ),
    "name": PiiKind(
        "true",
        rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}].)\p{{Ll}}++ (?=\p{{Lu}})(?<!\b{SENTENCE_OPENERS} )"
        r"\p{Lu}\p{Ll}++(?:[ -]\p{Lu}\p{Ll}++)?",
        {
            "listed_start": _vote_for(_matches(f"(?:^| ){GIVEN_NAMES} ")),
            "listed_end": _vote_for(_matches(f"[ -]{FAMILY_NAMES}$")),
            "listed_other": _vote_against(_matches(rf"\b{NON_PERSON_WORDS}\b")),
            "cue": _vote_for(
                _preceded_by(r"dear dr frau herr mme mr mrs ms name name\sis sr sra", 0)
            ),
        },
    ),
}

# Labelers shared by all PII kinds.
_COMMON_VOTES = {
    "glued": _vote_against(
        _matches(r"[\p{L}\p{N}_]\z", "before")
        + " OR "
        + _matches(r"^[\p{L}\p{N}_]", "after")
    ),
    "counter_cue": _vote_against(
        _preceded_by("build invoice isbn order part serial sku ticket version", 1)
    ),
}

# Three regex labelers, three gazetteer labelers and two context labelers.
LABELERS = (
    *("format", "checksum", "glued"),
    *("listed_start", "listed_end", "listed_other"),
    *("cue", "counter_cue"),
)


def votes(kind: PiiKind) -> str:
    """Build a SQL expression for the array of all labelers' votes on a span of this kind."""
    vote_exprs = _COMMON_VOTES | kind.votes
    return f"array({', '.join(vote_exprs.get(labeler, '0') for labeler in LABELERS)})"
