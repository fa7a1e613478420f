"""The eight detection rules: five resource rules and three activity rules."""
