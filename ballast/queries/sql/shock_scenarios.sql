-- What each standard scenario leaves of contributions, program revenue, investment income and government grants.
SELECT scenario, grants::DOUBLE AS grants, programs::DOUBLE AS programs, investments::DOUBLE AS investments,
    government::DOUBLE AS government
FROM (VALUES
    ('Grant Shock (-30%)', 0.7, 1, 1, 1),
    ('Program Rev Shock (-25%)', 1, 0.75, 1, 1),
    ('Investment Shock (-40%)', 1, 1, 0.6, 1),
    ('Gov Grant Shock (-50%)', 1, 1, 1, 0.5),
    ('Combined Recession (-20%)', 0.8, 0.8, 0.8, 0.8)
) standard(scenario, grants, programs, investments, government)
