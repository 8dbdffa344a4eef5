"""US arrivals model: I-94 arrival records, airports, city demographics and monthly
state temperatures, cleaned and joined on state code into a star (arrivals fact;
airport, city and temperature dimensions per state).

Two load styles: ``cloud`` cleans arrivals at scale, dropping open-ended stays and
unknown states during cleaning; ``local`` keeps undated stays and every state,
parses strictly and sets failing rows aside.
"""

VARIANTS = ("cloud", "local")
