"""Reference data for detecting personal names and generating realistic surrogates."""

from dataclasses import dataclass

FEMALE, MALE = "female", "male"

# Honorifics that precede a name. Only the abbreviated ones may end in a full stop.
SHORT_TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof")
TITLES = ("Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")
# Lowercase particles that may precede a surname.
PARTICLES = (
    "al",
    "bin",
    "da",
    "de",
    "del",
    "der",
    "di",
    "du",
    "la",
    "le",
    "van",
    "von",
)


@dataclass(frozen=True)
class Script:
    """A writing system's common given names by gender, surrogate syllables and gendered suffixes."""

    pattern: str
    given_names: dict[str, str]
    syllables: str
    gendered_endings: str = ""


SCRIPTS = (
    Script(
        r"\p{IsLatin}",
        {
            FEMALE: "Alice Amélie Barbara Camille Carmen Claire Elizabeth Emily Emma Fatima Greta"
            " Isabel Jane Jennifer Julia Laura Linda Lucía Maria Mary Olivia Priya Sarah Sophie",
            MALE: "Ahmed Carlos Daniel David Diego François Hans Jacques James Javier John Jürgen"
            " Luis Michael Miguel Pablo Paul Peter Pierre Rahul Richard Robert Thomas William",
        },
        "bal bren cor dal fen gar hol jor kel lan mar nor pel quin ros sel tor val wen zel",
        "ette us a o",
    ),
    Script(
        r"\p{IsCyrillic}",
        {
            FEMALE: "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        "бар вел гор дуб жур зор кал лар мир нес пол руд сав тар фил хол",
        "ская ский ова ева ина ов ев ин",
    ),
    Script(
        r"\p{IsGreek}",
        {
            FEMALE: "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
            MALE: "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        },
        "βαλ γερ δαμ ζαφ θεοδ καρ λαμ μαρ νικ παν ρουσ σταθ τριαν φωτ χαλ ψαρ",
        "ος ης ας ου η α",
    ),
)
