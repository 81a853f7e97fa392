"""Labeling functions for weak supervision. Each votes PII (1), not PII (-1), or abstains (0) on a span."""

from __future__ import annotations

import re

from reelwise.llm.pii_spans import Span, extract_digits, passes_luhn


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Common formats for each PII kind.
_FORMAT_PATTERNS = {
    "mailbox": re.compile(r".*[\[({](?:at|dot)[\])}].*", re.IGNORECASE),
    "telephone": re.compile(
        r"\+.*|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"
    ),
    "account": re.compile(
        r"[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{1,4})+"
    ),
    "identity": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "secret": re.compile(
        r"A[A-Z]{2}A[A-Z2-7]{16}|[a-z]{2,4}_(?:live_)?[A-Za-z0-9]{24,}"
    ),
}

# Country calling codes, card issuer prefixes, IBAN country codes and well-known access key prefixes.
_KNOWN_PREFIXES = {
    "telephone": (
        "+1",
        "+31",
        "+33",
        "+34",
        "+39",
        "+41",
        "+43",
        "+44",
        "+49",
        "+52",
        "+61",
        "+81",
        "+86",
        "+91",
    ),
    "account": (
        "34",
        "37",
        "4",
        "51",
        "52",
        "53",
        "54",
        "55",
        "6011",
        "AT",
        "CH",
        "DE",
        "ES",
        "FR",
        "GB",
        "IT",
        "NL",
    ),
    "secret": ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk_live_"),
}

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = _word_set(
    """alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma
    francisco george hans isabel jacques james jane javier jean jennifer jessica john jose joseph josé juan julia
    karen klaus laura linda lucia luis manuel maria marie maría mary michael michel monika nicolas patricia paul
    peter philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"""
)

# Known final words of a span: common family names in the same languages, street suffixes and top-level domains.
_KNOWN_SUFFIXES = {
    "person": _word_set(
        """anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález
        jackson johnson jones lefebvre lópez martin martínez meyer miller moore moreau müller petit pérez
        rodríguez schmidt schneider smith sánchez taylor wagner weber williams wilson"""
    ),
    "address": _word_set(
        "ave avenue blvd boulevard court drive lane place rd road square street terrace way"
    ),
    "mailbox": _word_set("com de edu es fr gov info io net org uk"),
}

# Words indicating that a capitalized phrase is a heading, place or organization rather than a person's name.
_NAME_STOPWORDS = _word_set(
    """a an and at by call city college commons company contact county dear dr for from general hello in inc
    institute lake license ltd madame monsieur mr mrs ms museum new north of on public river road school south
    street the this to university with"""
)

# Context keywords that typically precede each PII kind.
_CUES = {
    "mailbox": _word_set("contact correo courriel email mail reach write"),
    "telephone": _word_set(
        "call cell fax mobile phone tel telefon teléfono telephone téléphone whatsapp"
    ),
    "account": _word_set(
        "account amex card carte credit debit iban karte konto mastercard tarjeta visa"
    ),
    "identity": _word_set("security social ssn taxpayer"),
    "secret": _word_set(
        "apikey bearer credential key passphrase passwd password pwd secret token"
    ),
    "person": _word_set(
        "dear dr frau herr madame monsieur mr mrs ms name patient prof señor señora signed"
    ),
    "address": _word_set("address deliver home live lives resides ship"),
}

# Context keywords that typically precede non-personal identifiers.
_IMPERSONAL_CUES = _word_set(
    "build checksum commit doi ean hash invoice isbn md order part serial sha sku ticket version"
)

# Base rule spans are labeled using the equivalent candidate kind.
_KIND_ALIASES = {"email": "mailbox", "phone": "telephone", "card": "account"}
_CUE_WINDOW_WORDS = 3


def extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def usual_form(span: Span) -> int:
    return int(
        span.kind in _FORMAT_PATTERNS
        and bool(_FORMAT_PATTERNS[span.kind].fullmatch(span.value))
    )


def check_digits(span: Span) -> int:
    """Vote on checksum validity: Luhn for card numbers and mod-97 for IBANs."""
    if span.kind != "account":
        return 0
    if span.value[0].isdigit():
        return 1 if passes_luhn(extract_digits(span.value)) else -1
    iban = span.value.replace(" ", "")
    return (
        1
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        else -1
    )


def filler(span: Span) -> int:
    """Vote against likely placeholders: repeated words, very few distinct characters, or a plain word as a secret."""
    words = span.value.lower().split()
    has_repeated_word = span.kind in ("person", "address") and len(set(words)) < len(
        words
    )
    is_plain_word = (
        span.kind == "secret" and span.value.isalpha() and span.value[1:].islower()
    )
    return -(
        has_repeated_word
        or is_plain_word
        or len(set(filter(str.isalnum, span.value))) <= 2
    )


def known_opening(span: Span) -> int:
    if span.kind == "person":
        return int(extract_words(span.value)[0] in _GIVEN_NAMES)
    return int(span.value.startswith(_KNOWN_PREFIXES.get(span.kind, ())))


def known_ending(span: Span) -> int:
    return int(
        not _KNOWN_SUFFIXES.get(span.kind, frozenset()).isdisjoint(
            extract_words(span.value)[-1:]
        )
    )


def common_word(span: Span) -> int:
    return -(
        span.kind == "person"
        and not _NAME_STOPWORDS.isdisjoint(extract_words(span.value))
    )


def personal_cue(span: Span) -> int:
    window_size = 1 if span.kind == "person" else _CUE_WINDOW_WORDS
    return int(
        not _CUES.get(span.kind, frozenset()).isdisjoint(
            extract_words(span.before)[-window_size:]
        )
    )


def impersonal_cue(span: Span) -> int:
    return -(
        span.kind != "person"
        and not _IMPERSONAL_CUES.isdisjoint(
            extract_words(span.before)[-_CUE_WINDOW_WORDS:]
        )
    )


def assigned(span: Span) -> int:
    """Vote for a secret that follows an equals sign, since secrets usually appear in assignments."""
    return int(span.kind == "secret" and span.before.rstrip("\"' ").endswith("="))


REGEX_LABELERS = (usual_form, check_digits, filler)
GAZETTEER_LABELERS = (known_opening, known_ending, common_word)
CONTEXT_LABELERS = (personal_cue, impersonal_cue, assigned)
LABELERS = REGEX_LABELERS + GAZETTEER_LABELERS + CONTEXT_LABELERS


def apply_labelers(span: Span) -> list[int]:
    normalized_span = span._replace(kind=_KIND_ALIASES.get(span.kind, span.kind))
    return [labeler(normalized_span) for labeler in LABELERS]
