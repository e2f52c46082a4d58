"""English word lists used to replace tokens with typed placeholders. All entries are lowercase."""

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature, currency and proportion.
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters centimetre centimetres kilometer kilometers
    kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit kelvin
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent
""".split()

# Gendered pronouns, which vary with the name they refer to.
PRONOUNS = "he she him her his hers himself herself".split()

# Common sentence-initial words that should not be treated as names when capitalized.
SENTENCE_OPENERS = """
    a after all an and answer are as assume at before both but by calculate can compute consider determine did do does
    during each every explain find for from given how if in is it its let my no now of on or our since so solve some
    suppose that the their then there these they this those to today tomorrow was we were what when where which while
    who whose why will with write yesterday you your
""".split()
