"""Character-by-character reference implementation of masking, used to verify the production code without regexes."""

import unicodedata
from collections import Counter
from collections.abc import Iterable


def get_word_character_flags(text: str) -> list[bool]:
    """Return whether each character is a letter, a digit, a combining mark attached to either, or an underscore."""
    flags, in_alphanumeric_run = [], False
    for character in text:
        category = unicodedata.category(character)
        in_alphanumeric_run = (
            category.startswith("L")
            or category == "Nd"
            or (category == "Mn" and in_alphanumeric_run)
        )
        flags.append(in_alphanumeric_run or character == "_")
    return flags


def _fold_case(text: str, unicode_case: bool) -> str:
    def fold_character(character: str) -> str:
        if not unicode_case:
            return character.lower() if character.isascii() else character
        upper = character.upper()
        return (upper if len(upper) == 1 else character).lower()[0]

    return "".join(map(fold_character, text))


def mask_entry(text: str, entry: str, unicode_case: bool = False) -> tuple[str, int]:
    """Mask one entry at word boundaries and return the masked text and the number of replacements."""
    is_word_char = [False, *get_word_character_flags(text), False]
    folded_text = _fold_case(text, unicode_case)
    folded_entry = _fold_case(entry, unicode_case)
    parts, count, start = [], 0, 0
    while start < len(text):
        end = start + len(entry)
        if (
            folded_text[start:end] == folded_entry
            and is_word_char[start] != is_word_char[start + 1]
            and is_word_char[end] != is_word_char[end + 1]
        ):
            parts.append("*" * (len(entry.encode("utf-16-le")) // 2))
            count, start = count + 1, end
        else:
            parts.append(text[start])
            start += 1
    return "".join(parts), count


def mask(text: str, entries: Iterable[str], unicode_case: bool = False) -> str:
    """Mask the text by applying each distinct non-blank entry once, in sorted order."""
    for entry in sorted({entry for entry in entries if entry.strip(" \n")}):
        text, _ = mask_entry(text, entry, unicode_case)
    return text


def moderate(records: Iterable[tuple]) -> Counter:
    """Process (source, key, line) records sequentially and return a multiset of the delivered (key, line) pairs."""
    block_state = {}
    word_state = {}
    delivered = Counter()
    for source, key, line in records:
        field_count = {"message": 4, "block": 3, "word": 2}[source]
        fields = (line or "").split("|", field_count - 1)
        if len(fields) < field_count:
            continue
        if source == "block":
            block_state[fields[0], fields[1]] = fields[2].lower() == "block"
        elif source == "word":
            is_blank = not fields[0].replace("\N{NO-BREAK SPACE}", "_").strip()
            word_state[fields[0].lower()] = fields[1].lower() == "add" and not is_blank
        elif not block_state.get((fields[2], fields[1])):
            text = fields[3].lower()
            entries = [
                word
                for word, is_active in word_state.items()
                if is_active and (word in text or "*" in word)
            ]
            delivered[key, "|".join([*fields[:3], mask(fields[3], entries)])] += 1
    return delivered
