"""Synthetic training examples for the secret scanner: credentials in common formats, and benign look-alikes.

Rule matches from a corpus only cover formats the rules detect, so these examples add others. All values are random.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from parlane.llm.char_network import Snippet

# In a template, <a:4-9> expands to 4 to 9 random characters from alphabet "a", and <word> to a random word.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "u": string.ascii_letters + string.digits + "-_",
    "U": string.ascii_uppercase + string.digits,
}
_WORDS = "data user file main test build report image value index server client update model config module page".split()

# Publicly known formats of access tokens, generated passwords and keys.
_SECRET_TEMPLATES = (
    "ghp_<a:36-36>",
    "glpat-<u:20-20>",
    "xoxb-<d:11-13>-<d:11-13>-<a:24-24>",
    "sk_live_<a:24-34>",
    "sk-<a:32-48>",
    "AIza<u:35-35>",
    "AKIA<U:16-16>",
    "ASIA<U:16-16>",
    "eyJ<u:17-33>.eyJ<u:30-90>.<u:43-43>",
    "<b:40-40>",
    "<b:30-86>==",
    "<a:20-64>",
    "<h:32-64>",
    "<H:32-64>",
)
# Values that count as secrets only when the surrounding context indicates a credential.
_PASSWORD_TEMPLATES = ("<a:10-18>", "<h:12-22>", "<word><d:4-6>", "<Word><Word><d:1-4>")
_SECRET_CONTEXTS = (
    ("pwd=", " "),
    ("pass: ", "\n"),
    ("passphrase: '", "'"),
    ("the password is ", " "),
    ("--password ", " "),
    ("Authorization: Bearer ", "\n"),
    ('"private_key": "', '",'),
    ("ACCESS_KEY=", "\n"),
    ("://admin:", "@db.example.org/"),
)
_BENIGN_TEMPLATES = (
    "<d:4-4>-<d:2-2>-<d:2-2>",
    "<d:4-4>-<d:2-2>-<d:2-2>T<d:2-2>",
    "<d:1-3>.<d:1-3>.<d:2-3>.<d:2-3>",
    "<d:3-3>-<d:4-4>",
    "<d:8-19>",
    "v<d:1-2>.<d:1-2>.<d:1-2>-rc<d:1-1>",
    "<h:8-8>-<h:4-4>-<h:4-4>-<h:4-4>-<h:12-12>",
    "<h:8-12>",
    "<word><d:1-2>.example.com",
    "<word>.<d:2-4>",
    "<word><d:4-6>",
    "<word><Word>",
    "<word><Word><Word>",
    "<Word><Word><d:0-2>",
    "<word>_<word>_<d:1-4>.txt",
    "/<word>/<word><d:1-1>/<word>.py",
    "//www.example.org/<word>/<d:2-6>/<word>-<word>",
    "INV-<d:4-4>-<d:3-6>",
)
_NEUTRAL_CONTEXTS = (
    *[("", " ")] * 3,
    ("", ". "),
    ("", "\n"),
    ("(", ")"),
    ("id=", " "),
    ('"name": "', '",'),
    ("", "@example.org "),
)


def generate_synthetic_examples(
    count: int,
    corpus_contexts: Sequence[tuple[str, str]],
    context_chars: int,
    seed: int = 0,
) -> list[tuple[Snippet, int]]:
    """Generate labelled snippets, about half of them secrets, embedded in ``corpus_contexts`` or random filler text."""
    rng = random.Random(seed)

    def expand_placeholder(match: re.Match) -> str:
        if match[1] in _ALPHABETS:
            return "".join(
                rng.choices(
                    _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
                )
            )
        return rng.choice(_WORDS).title() if match[1] == "Word" else rng.choice(_WORDS)

    def generate_filler() -> str:
        return " ".join(rng.choices(_WORDS, k=rng.randint(0, 8)))

    categories = [
        (_SECRET_TEMPLATES, _NEUTRAL_CONTEXTS, 1),
        (_SECRET_TEMPLATES, _SECRET_CONTEXTS, 1),
        (_PASSWORD_TEMPLATES, _SECRET_CONTEXTS, 1),
    ]
    categories += [(_BENIGN_TEMPLATES, _NEUTRAL_CONTEXTS, 0)] * len(categories)
    examples = []
    for templates, contexts, label in rng.choices(categories, k=count):
        before, after = (
            rng.choice(corpus_contexts)
            if corpus_contexts and rng.random() < 0.5
            else (generate_filler(), generate_filler())
        )
        prefix, suffix = rng.choice(contexts)
        value = re.sub(
            r"<(\w+)(?::(\d+)-(\d+))?>", expand_placeholder, rng.choice(templates)
        )
        left = f"{before.rstrip()} {prefix}".lstrip()
        right = suffix + after.lstrip()
        examples.append(((left[-context_chars:], value, right[:context_chars]), label))
    return examples
