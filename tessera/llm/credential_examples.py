"""A labelled table for the credential formats: made-up credentials, and strings that look like them.

Credentials are random text that follows the layout of their kind; none of
them was ever in use.  Ordinary strings are the long words, names, paths,
numbers and links that texts hold as well.
"""

from __future__ import annotations

import random
import string

LETTERS, DIGITS = string.ascii_letters, string.digits
#: Layout per kind: fixed text, or (characters, how many of them).
LAYOUTS = {
    "access_key": ["ASIA", (string.ascii_uppercase + DIGITS, 16)],
    "personal_token": ["ghp_", (LETTERS + DIGITS, 36)],
    "payment_key": ["sk_live_", (LETTERS + DIGITS, 24)],
    "service_key": ["AIza", (LETTERS + DIGITS + "_-", 35)],
    "chat_token": ["xoxb-", (DIGITS, 12), "-", (DIGITS, 12), "-", (LETTERS + DIGITS, 24)],
    "web_token": ["eyJ", (LETTERS + DIGITS, 33), ".eyJ", (LETTERS + DIGITS + "_-", 60), ".", (LETTERS + DIGITS + "_-", 43)],
    "random_key": [(LETTERS + DIGITS + "+/", 40)],
}
WORDS = """internationalization telecommunications geschwindigkeitsbegrenzung anticonstitutionnellement
    responsabilidades donaudampfschifffahrtsgesellschaft interdisciplinarity mother-in-law-like breaking-news-from-berlin
    state-of-the-art-system well-known-and-long-used the-quick-brown-fox-jumps-over-the-dog hahahahahahahahahaha
    yes/no/maybe/later/never and/or/not/either electroencephalography krankenversicherungskarte
    desafortunadamente. extraordinairement. wirtschaftswissenschaften. misunderstandings...""".split()
#: Strings that are no credentials, by kind.
ORDINARY = {
    "word": " ".join(WORDS),
    "first word": " ".join(w.capitalize() for w in WORDS),
    "capitals": " ".join(w.upper() for w in WORDS),
    "number": """1234567890123456 00340434161094042557 978-3-16-148410-0 3.14159265358979323846 1000000000000000
        9807915762804499 4829104857261948 2023110500012345 192.168.100.200 0000000000000000 8336817302556419 7045192836650127
        6129384756019283 5501928374650192 27182818284590452353 2024-01-31-12-30-00 49.151.5550.1234 61803398874989484820""",
    "line": " ".join(c * n for c in LETTERS + DIGITS + "+/_.=-" for n in range(16, 56, 5)),
    "name": """getUserAccountSettings calculateMonthlyAverage2 http.client.connection.timeout user_profile_picture_url
        UnitedNationsSecurityCouncil JohnSmithAndCompany TheEndOfTheWorldAsWeKnowIt version-1.10.2-beta.3
        release_2022_10_final_v2 2023-11-05-meeting-notes.txt annual-report-final-v3.pdf img_20230514_183022.jpg""",
    "link": """src/main/java/org/example/App.java /usr/local/share/doc/readme.md docs/2021/annual-report-final.pdf
        www.example.org/articles/2019/07/summer-festival mail.subdomain.example.com/index.html chapter03/section12/figure7
        example.com/watch/list/page12 images/header-background-1920x1080.png news.example.net/2022/11/04/storm-warning""",
    "identifier": """550e8400-e29b-41d4-a716-446655440000 f81d4fae-7dec-11d0-a765-00a0c91e6bf6
        6ba7b810-9dad-11d1-80b4-00c04fd430c8 3d813cbb-47fb-32ba-91df-831e1593ac29 21f7f8de-8051-5b89-8680-0195ef798b6a""",
}


def labelled_strings(per_kind: int = 60, seed: int = 7) -> list[tuple[str, str]]:
    """(kind, string) rows: all ordinary strings, and so many made-up credentials of each kind."""
    rng = random.Random(seed)
    return [(kind, s) for kind, strings in ORDINARY.items() for s in strings.split()] + [
        (kind, "".join(part if isinstance(part, str) else "".join(rng.choices(part[0], k=part[1])) for part in layout))
        for kind, layout in LAYOUTS.items() for _ in range(per_kind)]
