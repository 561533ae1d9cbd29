"""Made-up secrets of many forms, and harmless strings that look alike, to learn the difference from.

Each form is a function of a random generator that returns the text before the string, the
string and the text after it. None of them is a real credential.
"""

from __future__ import annotations

import base64
import random
import string
from collections.abc import Callable, Mapping

Form = Callable[[random.Random], tuple[str, str, str]]
LETTERS = string.ascii_letters + string.digits
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu an er in on st".split()


def _some(rng: random.Random, low: int, high: int, letters: str = LETTERS) -> str:
    """Random characters with at least one digit."""
    drawn = rng.choices(letters, k=rng.randint(low, high))
    drawn[rng.randrange(1, len(drawn))] = rng.choice(string.digits)
    return "".join(drawn)


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def _encoded(rng: random.Random, low: int, high: int) -> str:
    return base64.b64encode(rng.randbytes(rng.randint(low, high))).decode()


def _prefixed(rng: random.Random) -> tuple[str, str, str]:
    mark = rng.choice("_-")
    return "", mark.join([*(_word(rng)[:4] for _ in range(rng.randint(1, 2))), _some(rng, 16, 40)]), ""


def _signed(rng: random.Random) -> tuple[str, str, str]:
    parts = [_encoded(rng, *size).rstrip("=").replace("+", "-").replace("/", "_") for size in ((12, 24), (24, 90), (24, 48))]
    return "", "eyJ" + ".".join(parts), ""


def _login(rng: random.Random) -> tuple[str, str, str]:
    return f"://{_word(rng)}:", _some(rng, 8, 20), f"@{_word(rng)}"


def _stated(rng: random.Random) -> tuple[str, str, str]:
    name = rng.choice(["password is ", "pwd ", "pwd=", "passphrase: ", "private key: ", "credential ", "login with "])
    return name, _some(rng, 8, 20), ""


SECRETS: Mapping[str, Form] = {
    "random key": lambda rng: ("", _some(rng, 20, 64), ""),
    "prefixed key": _prefixed,
    "encoded key": lambda rng: ("", _encoded(rng, 18, 48), ""),
    "signed token": _signed,
    "login in an address": _login,
    "stated password": _stated,
}

HARMLESS: Mapping[str, Form] = {
    "mail address": lambda rng: ("", f"{_word(rng)}.{_word(rng)}{rng.randrange(100)}", f"@{_word(rng)}.com"),
    "mail host": lambda rng: (f"{_word(rng)}@", f"{_word(rng)}{rng.randrange(10)}.{_word(rng)}.com", ""),
    "number": lambda rng: ("", str(rng.randrange(10**5, 10 ** rng.randint(6, 24))), ""),
    "grouped number": lambda rng: ("", rng.choice("-./").join(str(rng.randrange(10, 10**4)) for _ in range(rng.randint(2, 6))), ""),
    "time": lambda rng: ("", f"20{rng.randrange(10, 40)}-{rng.randrange(10, 13)}-{rng.randrange(10, 32)}T{rng.randrange(10, 24)}", ":15"),
    "path": lambda rng: ("", "/".join(_word(rng) for _ in range(rng.randint(2, 9))) + f"/{rng.randrange(3000)}.html", ""),
    "address": lambda rng: ("https:", f"//www.{_word(rng)}.com/{_word(rng)}-{_word(rng)}-{rng.randrange(10**6)}", ""),
    "file": lambda rng: ("", f"{_word(rng)}_{_word(rng)}-{rng.randrange(10)}.{rng.randrange(30)}.{rng.randrange(10)}.tar.gz", ""),
    "joined words": lambda rng: ("", "".join(_word(rng).capitalize() for _ in range(rng.randint(2, 6))) + rng.choice(["", "2"]), ""),
    "dashed words": lambda rng: ("", "-".join(_word(rng) for _ in range(rng.randint(2, 7))) + f"-{rng.randrange(100)}", ""),
    "part number": lambda rng: ("", f"{''.join(rng.choices(string.ascii_uppercase, k=3))}-{rng.randrange(10**3, 10**6)}", ""),
}


def made_strings(forms: Mapping[str, Form], count: int, seed: int) -> list[tuple[str, str, str]]:
    """``count`` strings with what stands before and after them, each form as often as the others."""
    rng = random.Random(seed)
    order = list(forms.values())
    return [order[k % len(order)](rng) for k in range(count)]
