"""Fixed vocabulary of the ordering site and the lunch poll."""

from __future__ import annotations

# Option group names as the ordering site prints them.
MAIN_GROUP = "Ana Yemek Seçimi"
SIDE_GROUP = "Yan Ürün Seçimi"
BREAD_GROUP = "Ekmek Seçimi"

# The seven daily menus the team orders from (product slugs on the ordering site).
TARGET_SLUGS = [
    "online-ozel-menu",
    "dusuk-kalorili-fit-menu",
    "etli-sebzeli-yemek-menu",
    "etli-yemek-menu",
    "pilav-ustu-menu",
    "sebzeli-yemek-menu",
    "tavuklu-yemek-menu",
]

# The general menu, used as the poll default when present.
DEFAULT_SLUG = "online-ozel-menu"

# Menu slug -> (display type, emoji), in the order meals are numbered in a poll.
MENU_TYPES = [
    ("online-ozel-menu", "Chef's Choice", "👨‍🍳"),
    ("tavuklu-yemek-menu", "Chicken", "🍗"),
    ("etli-yemek-menu", "Meat", "🥩"),
    ("etli-sebzeli-yemek-menu", "Meat & Veggie", "🥘"),
    ("sebzeli-yemek-menu", "Vegetarian", "🥬"),
    ("dusuk-kalorili-fit-menu", "Light / Fit", "🥗"),
    ("pilav-ustu-menu", "Rice Bowl", "🍚"),
]

# Reaction names that count as votes: keycap emoji one..nine map to meal index 1..9.
KEYCAPS = ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]

# Daily motivation lines of the poll announcement, rotated by day of year.
MOTTOS = [
    "İyi bir öğün, iyi bir güne yakışır — afiyet olsun! 🌟",
    "Bugün kendine iyi bak, güzel bir menü seç 🍀",
    "Ekip birlikte yer, birlikte güçlenir 💪",
    "Az kaldı öğle arasına — en sevdiğine oy ver! ⏰",
    "Sağlıklı seçim, mutlu öğleden sonra demek 🥗",
    "Bugünün enerjisi tabakta başlar ⚡",
    "Ne seçersen seç, birlikte yemek güzel 🤝",
]

# Calories assumed for a dish the lookup does not hold, and for a dish no rule matches.
DEFAULT_KCAL = 300
