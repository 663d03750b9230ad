"""Builders for small test tables. All names, chat messages and corrupt payloads are synthetic."""

import datetime
import hashlib
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moonledger import schemas

EXPORT_SCHEMAS = {
    "episode_files": schemas.ARCHIVED_FILE,
    "episode_bundles": schemas.BUNDLE,
    "moderator_log": schemas.WRAPPER,
    **{f"game_{name}": columns for name, columns in schemas.SILVER.items()},
}

MONDAY = datetime.datetime(2026, 3, 2, tzinfo=datetime.UTC)


def arrow_table(columns, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schemas.to_ddl(columns)))
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using an exported table's schema. Omitted columns are null."""
    return spark.createDataFrame(arrow_table(EXPORT_SCHEMAS[table_name], rows))


def export(folder, **tables):
    """Write the tables to a data folder as Parquet files. Omitted tables are written empty."""
    for name, columns in EXPORT_SCHEMAS.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def episode(episode_id, winner_team="Villagers", **columns):
    return {
        "episode_id": episode_id,
        "game_version": "1.0",
        "schema_version": 1,
        "configuration_json": '{"actTimeout":30}',
        "winner_team": winner_team,
        "final_day": 3,
        "final_phase": "Game Over",
        "terminated_with_agent_error": False,
        "source_path": f"{episode_id}.json",
        "source_sha256": str(episode_id),
        "source_bytes": 1,
        **columns,
    }


def player(
    episode_id,
    player_id,
    seat_index,
    model_name="m",
    team="Villagers",
    won=True,
    alive=True,
    **columns,
):
    return {
        "episode_id": episode_id,
        "player_id": player_id,
        "seat_index": seat_index,
        "model_name": model_name,
        "role": "Wolf" if team == "Werewolves" else "Villager",
        "team": team,
        "role_params_json": "{}",
        "is_alive_final": alive,
        "eliminated_during_day": -1,
        "is_winner": won,
        "is_alive_winner": bool(won and alive),
        **columns,
    }


def action(episode_id, step_index, seat_index, actor_id, action_type, **columns):
    return {
        "episode_id": episode_id,
        "step_index": step_index,
        "seat_index": seat_index,
        "actor_id": actor_id,
        "action_type": action_type,
        "day": 1,
        "phase": "Day",
        "kwargs_json": "{}",
        "source_path": f"{episode_id}.json",
        "source_sha256": str(episode_id),
        **columns,
    }


def event(episode_id, batch_index, entry_index, event_name, data=None, **columns):
    return {
        "episode_id": episode_id,
        "batch_index": batch_index,
        "entry_index": entry_index,
        "event_name": event_name,
        "data_type": "dict",
        "day": 1,
        "phase": "Day",
        "public": False,
        "data_json": json.dumps(
            data, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        ),
        "created_at": MONDAY
        + datetime.timedelta(minutes=batch_index, seconds=entry_index),
        **columns,
    }


def make_bundle(source_path, episode_id, content="", **records):
    """Build a bronze row. Bundles for the same episode are duplicates if ``content`` matches, and conflict otherwise."""
    rows_by_table = {
        "episodes": [episode(episode_id)],
        "players": [],
        "actions": [],
        "events": [],
        **records,
    }
    for name in ("episodes", "actions"):
        rows_by_table[name] = [
            {**row, "source_path": source_path} for row in rows_by_table[name]
        ]
    digest = hashlib.sha256(f"{episode_id}{content}".encode()).hexdigest()
    return {
        "source_path": source_path,
        "source_sha256": digest,
        "episode_id": episode_id,
        **rows_by_table,
    }


def generate_messy_tables(seed):
    """Generate random games from low-cardinality values so nulls, ties, duplicates and near matches occur together."""
    rng = random.Random(seed)
    games = [_generate_messy_game(rng, episode_id) for episode_id in range(1, 91)]
    tables = {}
    for name in schemas.SILVER:
        rows = [row for game in games if rng.random() > 0.03 for row in game[name]]
        rows += rng.sample(rows, len(rows) // 50) * 2
        tables[f"game_{name}"] = rng.sample(rows, len(rows))
    upload_scenarios = [("b", "")] * 3 + [
        ("b", "", "a", ""),
        ("b", "", "c", ""),
        ("b", "", "c", "edited", "d", "edited"),
    ]
    bundles = [
        make_bundle(f"{folder}/{episode_id}.json", episode_id, content, **game)
        for episode_id, game in enumerate(games, 1)
        for scenario in [rng.choice(upload_scenarios)]
        for folder, content in zip(scenario[::2], scenario[1::2])
    ]
    return {**tables, "episode_bundles": rng.sample(bundles, len(bundles))}


_NAMES = ["Ada", "ada", "Bo", "Çem", "😀", "～"]
_TEAMS = ["Villagers", "Werewolves"]
_MODELS = ["m", "M", "m ", 'q"é', "😀", "～"]
_EVENT_NAME_BY_ACTION = {
    "ChatAction": "discussion",
    "VoteAction": "vote_action",
    "EliminateProposalAction": "eliminate_proposal_action",
    "HealAction": "heal_action",
    "InspectAction": "inspect_action",
    "NoOpAction": "no_op_action",
    "BidAction": "bid_action",
}
_RAW_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026-02-30T10:00:00Z",
    "2026-03-01 10:00:00.25",
    "2026-03-01T23:30:00.000001-03:30",
]


def _generate_messy_game(rng, episode_id):
    def add_noise(value, *replacements, rate=0.08):
        return rng.choice(replacements or [None]) if rng.random() < rate else value

    player_ids = rng.sample(_NAMES, add_noise(4, 1, 3, 6, rate=0.2))
    winner_team = add_noise(rng.choice(_TEAMS), "Draw", None)
    config_json = add_noise(
        '{"actTimeout":30,"seed":%d}' % episode_id,
        "{",
        "[]",
        '{"discussion_protocol":{"a":["é",null]}}',
    )
    players = []
    for seat, name in enumerate(player_ids):
        team = (
            "Werewolves"
            if seat % 4 == 1
            else add_noise("Villagers", "Jesters", None, rate=0.02)
        )
        alive = rng.random() < 0.4
        players.append(
            player(
                episode_id,
                name,
                add_noise(seat, 0, 999, rate=0.03),
                add_noise(rng.choice(_MODELS + _MODELS[:2] * 3), rate=0.01),
                team,
                add_noise(team == winner_team, True, None, rate=0.01),
                add_noise(alive, rate=0.01),
                score=add_noise(rng.random()),
                eliminated_during_day=add_noise(
                    -1 if alive else rng.randrange(3), None, 1, -1
                ),
                eliminated_during_phase=add_noise(rng.choice(["Day", "Night"])),
            )
        )

    def pick_target():
        return add_noise(rng.choice(player_ids), "-1", "", "Zed", None, rate=0.25)

    actions, events = [], []
    for step in range(rng.choice([0, 4, 12, 40])):
        day_and_phase = {
            "day": add_noise(step // 9),
            "phase": add_noise("Night" if step % 9 > 6 else "Day"),
        }
        log = []
        for seat in rng.sample(range(len(player_ids)), rng.randint(0, len(player_ids))):
            action_type = rng.choice(
                [*_EVENT_NAME_BY_ACTION, *["VoteAction"] * 6, *["ChatAction"] * 3]
            )
            payload = {
                "actor_id": add_noise(player_ids[seat], "Zed", player_ids[0]),
                "target_id": pick_target(),
            }
            payload["message"] = rng.choice(["hi", "hi ", "", None, "é\n"])
            usage = {
                "prompt_tokens": add_noise(rng.randrange(50)),
                "completion_tokens": add_noise(rng.randrange(50)),
                "reported_cost": add_noise(rng.random(), None, 0.0, rate=0.2),
                "error": add_noise(None, "", " ", "boom", rate=0.2),
                "perceived_threat_level": rng.choice(["SAFE", "DANGER", None]),
            }
            actions.append(
                action(
                    episode_id,
                    step,
                    seat,
                    action_type=action_type,
                    **payload,
                    **usage,
                    **day_and_phase,
                )
            )
            data_types = ["dict", "ChatDataEntry", "DoctorHealActionDataEntry", None]
            for data_type in rng.choices(data_types, k=rng.randrange(4)):
                log.append(
                    (
                        _EVENT_NAME_BY_ACTION[action_type],
                        data_type,
                        add_noise(
                            payload, {**payload, "message": "hi"}, [payload], None
                        ),
                    )
                )
        for _ in range(rng.choice([0, 0, 1, 2])):
            vote_order = add_noise(
                rng.choices(player_ids, k=5), [], "Ada", '["Ada"]', None, rate=0.2
            )
            chat_order = add_noise(None, vote_order, [], 7, rate=0.5)
            order_payload = {
                "chat_order_of_player_ids": chat_order,
                "vote_order_of_player_ids": vote_order,
            }
            log += [
                (rng.choice(["discussion_order", "vote_order"]), "order", order_payload)
            ] * rng.randint(1, 2)
        if rng.random() < 0.5:
            fields = [
                "elected_target_player_id",
                "elected_player_id",
                "eliminated_player_id",
                "saved_player_id",
            ]
            name = rng.choice(["vote_result", "elimination", "heal_result"])
            outcome_payload = {field: pick_target() for field in fields}
            data_types = rng.choices(
                ["DayExileElectedDataEntry", "other", None], k=rng.randint(1, 3)
            )
            log += [
                (name, data_type, add_noise(outcome_payload))
                for data_type in data_types
            ]
        role_assignment = {
            "player_id": pick_target(),
            "role": add_noise("Villager"),
            "team": "Villagers",
        }
        log += rng.choices(
            [
                ("game_start", "card", role_assignment),
                (
                    "game_end",
                    "end",
                    {
                        "winner_ids": add_noise(
                            [player_ids[0], None], None, "Ada", rate=0.3
                        )
                    },
                ),
                (
                    "inspect_result",
                    "result",
                    {"target_id": pick_target(), "team": rng.choice([*_TEAMS, None])},
                ),
                (None, None, {"has_error": rng.choice([True, False, "true"])}),
            ],
            k=2,
        )
        for entry_index, (name, data_type, data) in enumerate(
            rng.sample(log, len(log))
        ):
            overrides = {
                "public": rng.choice([True, False, None]),
                "visible_to": add_noise(
                    rng.choices([*player_ids, None], k=rng.randrange(3))
                ),
                "created_at": add_noise(
                    MONDAY
                    + datetime.timedelta(
                        minutes=rng.randrange(-200, 30) + episode_id * 300
                    )
                ),
                "created_at_raw": rng.choice(_RAW_TIMESTAMPS),
                "description": f"entry {entry_index}",
                **add_noise({}, {"data_json": '{"actor_id":"Ada'}, rate=0.02),
            }
            events.append(
                event(
                    episode_id,
                    step,
                    entry_index,
                    name,
                    data,
                    data_type=data_type,
                    **day_and_phase,
                    **overrides,
                )
            )
    episodes = [
        episode(
            episode_id,
            winner_team,
            configuration_json=config_json,
            final_day=add_noise(3),
            game_version=add_noise("1.0"),
        )
    ]
    return {
        "episodes": episodes,
        "players": players,
        "actions": actions,
        "events": events,
    }
