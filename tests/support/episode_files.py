"""Builders for a small valid episode file and its variants. All players, prompts and chat messages are synthetic."""

import json

DROP = object()

# Listed in seat order. The roster and the configured agents deliberately use a different order.
SEATS = [
    ("Bo", "Wolf", "Werewolves"),
    ("Çem", "Seer", "Villagers"),
    ("Ada", "Villager", "Villagers"),
]


def wrapper(data_type, **event):
    return {"data_type": data_type, "json_str": json.dumps(event)}


def make_document(episode_id=1):
    def make_turn(seat, action=None, descriptions=("Night falls.",)):
        name, role, team = SEATS[seat]
        event_views = [{"day": 0, "description": text} for text in descriptions]
        observation = {
            "player_id": name,
            "role": role,
            "team": team,
            "new_player_event_views": event_views,
        }
        return {"action": action, "observation": {"raw_observation": observation}}

    def make_roster_entry(seat):
        name, role, team = SEATS[seat]
        elimination_status = (
            (False, 1, "Day") if team == "Werewolves" else (True, -1, None)
        )
        return {
            "id": name,
            **dict(
                zip(
                    ["alive", "eliminated_during_day", "eliminated_during_phase"],
                    elimination_status,
                )
            ),
            "agent": {"id": name, "role": role, "display_name": f"Model {name} "},
        }

    chat = {
        "actor_id": "Çem",
        "day": 1,
        "phase": "Day",
        "message": "Bo is a wolf ✓",
        "cost": 0.5,
        "error": None,
    }
    chat |= {
        "raw_prompt": "Speak now.",
        "raw_completion": "I will.",
        "prompt_tokens": 10,
    }
    failed_action = {
        "actor_id": "Bo",
        "day": 1,
        "phase": "Day",
        "error": "timed out",
        "raw_prompt": None,
    }
    game_end = {
        "all_players": [
            make_roster_entry(2),
            make_roster_entry(0),
            make_roster_entry(1),
        ],
        "all_players_and_role": {name: role for name, role, _ in SEATS},
        "scores": {"Ada": 1, "Bo": 0, "Çem": 1.5},
        "winner_ids": ["Ada", "Çem"],
        "winner_team": "Villagers",
        "last_day": 1,
        "last_phase": "Game Over",
        "terminated_with_agent_error": False,
    }
    role_card = {
        "player_id": "Bo",
        "role": "Wolf",
        "team": "Werewolves",
        "rule_of_role": "Hide.",
    }
    moderator_log = [
        [
            wrapper(
                "RoleCardDataEntry",
                event_name="game_start",
                visible_to=["Bo"],
                data=role_card,
            )
        ],
        [],
        [
            wrapper(
                "dict",
                event_name="discussion",
                description="Speak now.",
                day=1,
                phase="Day",
                data=chat,
            ),
            wrapper(
                "NoneType",
                event_name="day_start",
                description="Dawn.",
                created_at="2026-03-01T10:00:00+01:00",
            ),
        ],
    ]
    return {
        "id": f"uuid-{episode_id}",
        "schema_version": 1,
        "version": "1.0",
        "configuration": {
            "seed": 7,
            "actTimeout": 30,
            "agents": [{"id": "Ada", "role": "Wolf"}, {"id": "Çem"}],
        },
        "rewards": [0.0, 1.5, 1.0],
        "steps": [
            [make_turn(0), {"observation": {}}, make_turn(2, {})],
            [
                make_turn(0),
                make_turn(1),
                {"action": None, "observation": {"raw_observation": None}},
            ],
            [
                make_turn(
                    0,
                    {"action_type": "NoOpAction", "kwargs": failed_action},
                    ["Dawn.", "Night falls."],
                ),
                make_turn(1, {"action_type": "ChatAction", "kwargs": chat}),
                make_turn(2),
            ],
        ],
        "info": {
            "EpisodeId": episode_id,
            "GAME_END": game_end,
            "MODERATOR_OBSERVATION": moderator_log,
        },
    }


def make_long_game(steps, prompt_chars):
    """Return a valid document with extra chat steps, repeating each prompt in the moderator log and player observations."""
    game = make_document()
    for step in range(steps):
        seat = step % len(SEATS)
        prompt = f"Turn {step}. ".ljust(prompt_chars, "x")
        chat = {
            "actor_id": SEATS[seat][0],
            "day": 1,
            "phase": "Day",
            "message": f"Line {step}",
            "raw_prompt": prompt,
        }
        chat["reasoning"] = f"{'Let me think. ' * 100}Done with {step}."
        turns = json.loads(
            json.dumps([{**turn, "action": None} for turn in game["steps"][2]])
        )
        turns[seat]["action"] = {"action_type": "ChatAction", "kwargs": chat}
        turns[seat]["observation"]["raw_observation"]["new_player_event_views"] = [
            {"day": 1, "description": prompt}
        ]
        game["steps"].append(turns)
        log_entry = wrapper(
            "dict",
            event_name="discussion",
            description=prompt,
            day=1,
            phase="Day",
            data=chat,
        )
        game["info"]["MODERATOR_OBSERVATION"].append([log_entry])
    return game


def edited(pointer, value, episode_id=1):
    """Build a valid document, then set a slash-separated path to ``value``, or delete it if ``value`` is ``DROP``."""
    parent = root = make_document(episode_id)
    *parent_keys, leaf_key = (
        int(part) if part.isdigit() else part for part in pointer.split("/")
    )
    for key in parent_keys:
        parent = parent[key]
    if value is DROP:
        del parent[leaf_key]
    else:
        parent[leaf_key] = value
    return root


def json_pointers(value, prefix=""):
    """Recursively yield the slash-separated path of every nested value in a document."""
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for key, child in children:
        yield f"{prefix}{key}"
        yield from json_pointers(child, f"{prefix}{key}/")


def encoded(content, **json_options):
    return (
        content
        if isinstance(content, bytes)
        else json.dumps(content, **json_options).encode()
    )


def write_landing_file(landing_dir, path, content):
    target = landing_dir / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(encoded(content))
    return target
