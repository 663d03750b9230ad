"""Game constants and Spark SQL predicates shared across jobs."""

# Configuration keys that determine whether two games used the same rules, in fingerprint order.
RULE_KEYS = (
    "day_exile_reveal_level",
    "night_elimination_reveal_level",
    "day_voting_protocol",
    "discussion_protocol",
    "night_vote_protocol",
    "randomize_ids",
    "randomize_roles",
    "episodeSteps",
    "actTimeout",
    "runTimeout",
    "maxLogLength",
)

# Payload keys for prompts, reasoning and rule text. These are archived but excluded from stored events.
AUDIT_KEYS = (
    "raw_prompt",
    "raw_completion",
    "reasoning",
    "action_json_schema",
    "rule_of_role",
    "discussion_rule",
    "voting_protocol_rule",
    "day_discussion_protocol_rule",
    "night_discussion_protocol_rule",
    "day_voting_protocol_rule",
    "night_voting_protocol_rule",
)

# Fields of a submitted action that are stored only in the archive.
ARCHIVED_KWARGS = ("raw_prompt", "raw_completion")

# The event name the moderator logs for each known action type.
EVENT_NAME_BY_ACTION_TYPE = {
    "ChatAction": "discussion",
    "VoteAction": "vote_action",
    "EliminateProposalAction": "eliminate_proposal_action",
    "HealAction": "heal_action",
    "InspectAction": "inspect_action",
    "NoOpAction": "no_op_action",
}

# Episodes: the game finished with a winning team and the agent error flag is explicitly false.
IS_COMPLETED = """(
    final_phase = 'Game Over' AND winner_team IN ('Villagers', 'Werewolves') AND NOT terminated_with_agent_error
) IS TRUE"""

# Actions: older games record the wolves' night vote as an ordinary vote; a null phase is treated as day.
IS_DAY_VOTE = "(action_type = 'VoteAction' AND phase IS DISTINCT FROM 'Night')"
IS_WOLF_VOTE = "(action_type = 'EliminateProposalAction' OR (action_type = 'VoteAction' AND phase <=> 'Night'))"
HAS_ERROR = "(error IS NOT NULL AND error <> '')"

# Actions and outcomes: '-1' is the sentinel value for no target.
HAS_TARGET = "(target_id IS NOT NULL AND target_id <> '-1')"

# Events: the chat message visible to all players, as opposed to its private telemetry copy.
IS_PUBLIC_CHAT = (
    "(event_name = 'discussion' AND data_type = 'ChatDataEntry' AND public)"
)
