"""Constants defined by the event feed: pitch dimensions, periods and categorical values."""

# Pitch dimensions in the feed's units. The acting team always attacks the goal at x = 120.
PITCH_LENGTH = 120
PITCH_WIDTH = 80
GOAL_CENTRE_Y = 40
GOAL_WIDTH = 8

# Periods and their start minutes: 1 and 2 are the halves, 3 and 4 are extra time, and 5 is the shootout.
SHOOTOUT_PERIOD = 5
PERIOD_START_MINUTES = {1: 0, 2: 45, 3: 90, 4: 105, 5: 120}

# Cards that send a player off, and the event types that may still reference that player afterwards.
DISMISSAL_CARDS = ("Red Card", "Second Yellow")
ALLOWED_AFTER_DISMISSAL = ("Substitution", "Player Off", "Bad Behaviour")

# Event types that may reference a player on the bench.
ALLOWED_FROM_BENCH = ("Bad Behaviour",)

# Pass types that restart play.
SET_PIECES = ("Corner", "Free Kick", "Throw-in", "Goal Kick", "Kick Off")

# Event types that always count as a defensive action; a duel counts only when it is a tackle.
DEFENSIVE_ACTIONS = ("Interception", "Foul Committed", "Dribbled Past")

# The competition stage that identifies a league match.
LEAGUE_STAGE = "Regular Season"
