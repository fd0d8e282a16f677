"""Lexicons and per-script alphabets for name detection and surrogate name generation."""

# Common given names by script and gender. A name's surrogate is drawn from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María
        Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""",
    (
        "Latin",
        "male",
    ): """
        Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael
        Miguel Mohammed Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Άννα Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}

# Honorifics that precede a name, keyed by the gender they imply. They are not replaced.
TITLES = {
    "female": "Mrs Ms Miss Frau Mme Mlle Madame Sra Srta Señora".split(),
    "male": "Mr Sir Herr Monsieur Sr Señor".split(),
    None: "Dr Prof".split(),
}

# Self-introduction phrases, matched case-insensitively.
INTRODUCTION_PHRASES = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m['’]appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)

# Particles that may precede a surname. Like titles, they are not replaced.
NAME_PARTICLES = "de del da di du la le van von der den el al".split()

# Words that are capitalized in headlines and letters but are never part of a name.
FUNCTION_WORDS = """
    The And Or Of In On At Is Was Are Has Have For With From That This Not
    Dear Hello Thanks""".split()

# Context words that count as evidence for or against a candidate being a person name.
WORDS_BEFORE_PERSON = (
    "by with dear hello hi thanks said asked told met mit avec par con por".split()
)
WORDS_AFTER_PERSON = (
    "said says wrote writes asked told met who sagte schrieb dit écrit dijo".split()
)
WORDS_BEFORE_NON_PERSON = (
    "the a an in at near der die das dem im le les au à el los las en".split()
)

# Words that mark a candidate as a place, an organization or a product.
NON_PERSON_WORDS = """
    san santa saint st new north south east west united city county state states republic river lake
    mount street road rd avenue airport station zoo museum university college school institute
    hospital bank company corporation group foundation association department ministry council
    inc ltd llc gmbh license licence version edition server""".split()

# Suffixes that indicate gender. They are preserved, so relatives' surrogates share a stem.
GENDERED_SUFFIXES = (
    "ова ева ина ская ов ев ин ский а я ος ης ας ου α η ska ski ová a o".split()
)

# Suffixes appended to a generated stem to form a given name, by script and gender.
GIVEN_NAME_SUFFIXES = {
    ("Latin", "female"): "ina",
    ("Latin", "male"): "bert",
    ("Cyrillic", "female"): "ина",
    ("Cyrillic", "male"): "слав",
    ("Greek", "female"): "ίνα",
    ("Greek", "male"): "ος",
}


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# (regex character class, replacement characters) pairs. The first matching class is used.
DIGIT_ALPHABET = (r"\p{N}", "0123456789")
LATIN_ALPHABETS = (
    ("aeiouàáâãäåæèéêëìíîïòóôõöøùúûüœ", "aeiou"),
    (r"\p{IsLatin}", "bcdfghklmnprstvz"),
)
ALPHABETS = (
    DIGIT_ALPHABET,
    *LATIN_ALPHABETS,
    ("аеёиоуыэюяіїє", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("αεηιουωάέήίόύώϊϋ", "αεηιοω"),
    (r"\p{IsGreek}", "βγδκλμνπρτ"),
    ("աեէըիոօ", "աեիո"),
    (r"\p{IsArmenian}", "բգդզլկմնպսվտր"),
    (r"\p{IsGeorgian}", _char_range("ა", "ჰ")),
    (r"\p{IsHebrew}", _char_range("\u05d0", "\u05ea")),
    (r"\p{IsArabic}", _char_range("\u0627", "\u063a")),
    (r"\p{IsDevanagari}", _char_range("क", "ह")),
    (r"\p{IsThai}", _char_range("ก", "ฮ")),
    (r"\p{IsHiragana}", _char_range("あ", "ん")),
    (r"\p{IsKatakana}", _char_range("ア", "ン")),
    (r"\p{IsHangul}", "김이박최정민서준지현수영"),
    (r"\p{IsHan}", "王李张刘陈杨明华文平安林"),
)
