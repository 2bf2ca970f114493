"""Name lists and alphabets used to detect person names and generate surrogates."""

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    ("latin", "female"): """
        Aisha Alice Amanda Anna Barbara Camille Carmen Charlotte Chloé Claire Claudia Elena Elizabeth Emily Emma
        Fatima Giulia Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret
        Maria Marie Mary María Mei Michelle Monika Nancy Nathalie Ngozi Olivia Patricia Priya Rachel Sabine Sandra
        Sarah Sofia Sophie Susan Ursula Yoko
    """,
    ("latin", "male"): """
        Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Chinedu Christopher Daniel David
        Edward François George Giovanni Hans Henry Hiroshi Jacques James Javier John Joseph José Juan Jürgen Kevin
        Klaus Kwame Lucas Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter Pierre Rahul Richard
        Robert Stefan Steven Thomas Wei William Wolfgang
    """,
    ("cyrillic", "female"): """
        Анастасия Анна Дарья Екатерина Елена Ирина Людмила Марина Мария Наталья Оксана Ольга Светлана Татьяна Юлия
    """,
    ("cyrillic", "male"): """
        Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Игорь Максим Михаил Николай Олег Павел Сергей
    """,
    (
        "greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία Χριστίνα",
    (
        "greek",
        "male",
    ): "Αθανάσιος Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Χρήστος",
    ("arabic", "female"): "خديجة زينب عائشة فاطمة مريم",
    ("arabic", "male"): "إبراهيم أحمد خالد محمد يوسف",
    ("hebrew", "female"): "אסתר לאה רבקה רחל",
    ("hebrew", "male"): "אברהם יוסף יעקב משה",
}

# Common Chinese surnames, common given-name characters, and honorifics that follow a name.
HAN_SURNAMES = "王李张刘陈杨黄赵周吴徐孙朱胡郭何"
HAN_GIVEN = "伟芳娜秀英敏静丽强磊洋勇艳杰娟涛"
HAN_HONORIFICS = "先生 女士 小姐 教授".split()

# Honorifics that precede a name, mapped to the final letter that marks gender in a Latin-script surrogate.
HONORIFICS = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа السيدة".split(), "a"
    ),
    **dict.fromkeys("Mr Herr Monsieur Señor Sr Господин السيد".split(), "o"),
    **dict.fromkeys("Dr Prof".split(), ""),
}

# Words that are capitalized in headings and titles but are not part of a name.
STOP_WORDS = "The And But For From With Was Has Had Is In On Of To At By".split()

# Suffixes that indicate gender: first for Slavic, Greek and Icelandic surnames, then for unlisted given names.
GENDERED_SUFFIXES = """
    ов ова ев ева ин ина ский ская ski ska ov ova ová ος ης ας ου dóttir
    a e i o u y elle ette ine us bert а я ей ий α η ω
""".split()

# (pattern, alphabet) pairs. A character is replaced with one from the alphabet of the first matching pattern.
ALPHABETS = (
    (r"\p{Nd}", "0123456789"),
    ("[aeiouyà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюяєії]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτφχ"),
    (r"\p{IsArabic}", "ابتجحدرسعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחילמנסערשת"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवसह"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴徐孙马朱胡林"),
    (r"\p{IsHiragana}", "あいうかきくさしたちなにはまみやら"),
    (r"\p{IsKatakana}", "アイウカキクサシタチナニハマミヤラ"),
    (r"\p{IsHangul}", "김이박최정강조윤장임한오서신권황"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)
