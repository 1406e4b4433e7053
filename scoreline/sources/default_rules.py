"""Default rules for public international football data, used when the caller provides none.

Within a list, the first matching rule applies. The source data was decoded with the wrong encoding upstream,
which is why some spellings contain U+FFFD or a question mark.
"""

# Stage label rules: (match type, pattern, stage ordinal).
STAGE_RULES = [
    ("prefix", "Preliminary", 1),
    ("prefix", "Group", 2),
    ("exact", "First round", 3),
    ("exact", "Round of 16", 4),
    ("exact", "Quarter-finals", 5),
    ("exact", "Semi-finals", 6),
    ("prefix", "Match for third", 7),
    ("prefix", "Play-off for thir", 7),
    ("exact", "Third place", 7),
    ("exact", "Final", 8),
]

# Team and player name rules: (rule set, match type, pattern, optional team filter, replacement name).
NAME_RULES = [
    ("team", "exact", "C�te d'Ivoire", None, "Cote d'Ivoire"),
    ("team", "contains", "Bosnia", None, "Bosnia and Herzegovina"),
    ("placing", "contains", "Germany", None, "Germany"),
    ("successor", "prefix", "Germany", None, "Germany"),
    ("player", "exact", "PERI�I?", None, "PERISIC"),
    ("player", "prefix", "PEL� ", None, "PELÉ"),
    ("player", "prefix", "ROM�RIO", None, "ROMARIO"),
    ("player", "exact", "M�LLER", None, "MULLER"),
    ("player", "exact", "D�EKO", None, "DZEKO"),
    ("player", "exact", "Z� ROBERTO", None, "ZÉ ROBERTO"),
    ("player", "exact", "CH. AR�NGUIZ", None, "CH. ARANGUIZ"),
    ("player", "exact", "Hugo S�NCHEZ", None, "Hugo SÁNCHEZ"),
    ("player", "exact", "URE�A M.", None, "URENA M."),
    ("player", "exact", "MATTH�US", None, "MATTHAUS"),
    ("player", "exact", "SIM�O", None, "SIMAO"),
    ("player", "exact", "SCH�RRLE", None, "SCHURRLE"),
    ("player", "exact", "G�TZE", None, "GOTZE"),
    ("player", "exact", "KAK�", None, "KAKÁ"),
    ("player", "exact", "�ZIL", None, "OZIL"),
    ("player", "exact", "VR�AJEVI?", None, "VRSAJEVIC"),
    ("player", "exact", "IBI�EVI?", None, "IBISEVIC"),
    ("player", "exact", "ALLB�CK", None, "ALLBACK"),
    ("player", "exact", "MAND�UKI?", None, "MANDZUKIC"),
    ("player", "exact", "ADEMIR DA GUIA", None, "ADEMIR"),
    ("player", "exact", "D. FORLAN", None, "FORLAN"),
    ("player", "exact", "D.FORLAN", None, "FORLAN"),
    ("player", "contains", "BATISTUTA", None, "Gabriel BATISTUTA"),
    ("player", "contains", "KLINSMANN", None, "Juergen KLINSMANN"),
    ("player", "contains", "VIERI", None, "Christian VIERI"),
    ("player", "contains", "HENRY", None, "Thierry HENRY"),
    ("player", "contains", "RONALDO", "POR", "Cristiano RONALDO"),
]
