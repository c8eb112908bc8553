"""Lower-case gazetteers for the PII labeling functions, covering English, French, German and Spanish."""

# Common given names.
GIVEN_NAMES = """
    alice ana andreas anna antonio barbara camille carlos carmen catherine charles claire daniel david elizabeth emma
    françois hans isabel jacques james javier jean jennifer jessica john josé joseph juan julia jürgen karen klaus
    laura linda lucía luis manuel maria maría marie mary michael michel miguel monika nathalie nicolas patricia paul
    pedro peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""".split()

# Common family names.
FAMILY_NAMES = """
    anderson becker bernard brown davis dubois dupont durand fernández fischer garcia garcía gómez gonzález hoffmann
    jackson johnson jones laurent lefebvre leroy lópez martin martínez meyer miller moore moreau müller pérez
    rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson
""".split()

# Honorifics and salutations that precede a name.
TITLES = "dear doctor dr frau herr madame mme monsieur mr mrs ms prof señor señora sr sra".split()

# Street types.
STREET_WORDS = """
    allee ave avenida avenue blvd boulevard calle court drive lane place platz plaza rd road rue straße street weg
""".split()

# Words indicating that a capitalised phrase is an organization, location, date or title rather than a person.
IMPERSONAL_WORDS = """
    april august bank college commons company corp corporation county december department february foundation friday
    general gmbh group inc institute international january july june lake license llc ltd march monday mountain
    national new north november october public river saturday school september software south states sunday the
    thursday tuesday united university version wednesday
""".split()

# Personal email providers.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton yahoo".split()

# Local parts of role-based email addresses, which do not identify a person.
ROLE_MAILBOXES = "abuse admin info noreply postmaster sales support webmaster".split()

# API key and token prefixes used by popular services.
KEY_PREFIXES = (
    "aiza akia eyj gho_ ghp_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-".split()
)

# Context words that precede PII, by span kind.
PHONE_CUES = "call cell fax handy mobile móvil phone tel telefon teléfono telephone téléphone".split()
CUES = {
    "email": "contact correo courriel email mail write".split(),
    "ip": "client host ip login visitor".split(),
    "card": "amex card carte credit kreditkarte mastercard tarjeta visa".split(),
    "phone": PHONE_CUES,
    "local_phone": PHONE_CUES,
    "national_id": "ausweis dni identity nif passport security ssn taxpayer".split(),
    "address": "address adresse dirección habite lives living resides vive wohnt".split(),
    "person": [
        *TITLES,
        *"author contact name named nom nombre patient regards signed sincerely".split(),
    ],
    "secret": "apikey authorization bearer clave clé contraseña key passe password passwort secret token".split(),
}

# Context words that precede a non-personal identifier or name.
NEGATIVE_CUES = """
    article build chapter checksum commande commit digest figure hash hotel invoice isbn item model order pedido product
    rechnung release revision section serial sha sku ticket tracking uuid version
""".split()

# Units that follow a quantity.
UNITS = (
    "bytes dollars eur euros items kg km metres miles people tonnes units usd".split()
)
