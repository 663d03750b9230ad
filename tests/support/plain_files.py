"""Pure-Python reference implementation of the jobs that process episode files and moderator wrappers."""

import collections
import hashlib
import json
import math

from moonledger.game import AUDIT_KEYS, EVENT_NAME_BY_ACTION_TYPE

UNREADABLE = object()

# Required structure: a dict lists the required keys, a list gives the shape of its elements, and None matches any value.
_PLAYER_SHAPE = {
    **dict.fromkeys(
        ["id", "alive", "eliminated_during_day", "eliminated_during_phase"]
    ),
    "agent": dict.fromkeys(["id", "role", "display_name"]),
}
_GAME_END_SHAPE = {
    **dict.fromkeys(["winner_team", "last_day", "last_phase"]),
    **{
        "all_players": [_PLAYER_SHAPE],
        "all_players_and_role": {},
        "scores": {},
        "winner_ids": [None],
    },
}
_ROOT_SHAPE = {
    **{
        "id": None,
        "schema_version": None,
        "configuration": {},
        "rewards": [None],
        "steps": [None],
    },
    "info": {
        "EpisodeId": None,
        "GAME_END": _GAME_END_SHAPE,
        "MODERATOR_OBSERVATION": [None],
    },
}
_IDENTITY_SHAPE = dict.fromkeys(["player_id", "role", "team"])


def matches_shape(value, shape):
    match shape:
        case dict():
            return isinstance(value, dict) and all(
                key in value and matches_shape(value[key], shape[key]) for key in shape
            )
        case [element_shape]:
            return isinstance(value, list) and all(
                matches_shape(item, element_shape) for item in value
            )
    return True


def strict(text):
    violations = []

    def build_object(pairs):
        violations.extend(
            key
            for key, count in collections.Counter(key for key, _ in pairs).items()
            if count > 1
        )
        return dict(pairs)

    def parse_float(literal):
        violations.extend([literal] * math.isinf(float(literal)))
        return float(literal)

    try:
        value = json.JSONDecoder(
            object_pairs_hook=build_object,
            parse_float=parse_float,
            parse_constant=violations.append,
        ).decode(text)
    except (ValueError, TypeError):
        return UNREADABLE
    return UNREADABLE if violations else value


def printed(value):
    match value:
        case dict():
            return (
                "{"
                + ",".join(
                    f"{printed(key)}:{printed(value[key])}" for key in sorted(value)
                )
                + "}"
            )
        case list():
            return "[" + ",".join(map(printed, value)) + "]"
        case float() if value.is_integer() and abs(value) < 1e16:
            return str(int(value))
    return json.dumps(value, ensure_ascii=False)


def compacted(value):
    match value:
        case {"error": error, **rest}:
            return compacted(
                {**rest, "has_error": error not in (None, False, 0, "", [], {})}
            )
        case dict():
            return {
                key: compacted(value[key]) for key in value.keys() - set(AUDIT_KEYS)
            }
        case list():
            return list(map(compacted, value))
    return value


def sha256_hex(text):
    return hashlib.sha256(
        text if isinstance(text, bytes) else text.encode()
    ).hexdigest()


def size(text):
    return len((text or "").encode())


def whole(value):
    return value if type(value) is int else None


def event_columns(data_type, event):
    is_action_event = (
        data_type == "dict"
        and event["event_name"] in EVENT_NAME_BY_ACTION_TYPE.values()
    )
    has_audit_text = any(
        matches_shape(event, {"data": {key: None}})
        for key in ("raw_prompt", "raw_completion")
    )
    passthrough_columns = [
        "event_name",
        "source",
        "phase",
        "detailed_phase",
        "public",
        "visible_to",
        "visible_in_ui",
    ]
    return {
        **{name: event.get(name) for name in passthrough_columns},
        "data_type": data_type,
        "day": whole(event.get("day")),
        "created_at_raw": event.get("created_at"),
        "description": (
            None if is_action_event or has_audit_text else event.get("description")
        ),
        "data_json": printed(compacted(event.get("data"))),
    }


def player_identity(record):
    return tuple(printed(record[key]) for key in _IDENTITY_SHAPE)


def enumerate_cells(grid):
    return [(i, j, cell) for i, row in enumerate(grid) for j, cell in enumerate(row)]


class ReferenceFile:
    """Expected results for one landed file. Methods named after a query yield the file's rows for that query."""

    def __init__(self, path, content):
        self.path, self.content = path, content
        text = content.decode("utf-8", errors="replace")
        self.is_utf8 = text.encode() == content
        self.doc = strict(text.removeprefix("\ufeff"))

    @property
    def verdict(self):
        return next(
            (verdict for verdict, passed in self._conditions() if not passed),
            "accepted",
        )

    def _conditions(self):
        doc = self.doc
        yield "encoding", self.is_utf8
        yield "json", doc is not UNREADABLE
        yield "envelope", matches_shape(doc, _ROOT_SHAPE) and printed(
            doc["schema_version"]
        ) == "1"
        roster = self.ending["all_players"]
        log = doc["info"]["MODERATOR_OBSERVATION"]
        yield "envelope", whole(doc["info"]["EpisodeId"]) is not None and doc[
            "steps"
        ] and roster
        yield "seats", matches_shape(doc["steps"], [[{}]]) and set(
            map(len, doc["steps"])
        ) == {len(roster)}
        yield "seats", all(
            isinstance(turn.get("observation"), dict | None)
            for *_, turn in enumerate_cells(doc["steps"])
        )
        yield "seats", matches_shape(
            [observation for *_, observation in self.observations], [_IDENTITY_SHAPE]
        )
        seat_identities = {
            (seat, *player_identity(observation))
            for _, seat, observation in self.observations
        }
        yield "seats", sorted(identity[0] for identity in seat_identities) == list(
            range(len(roster))
        )
        observed_player_ids = sorted({identity[1] for identity in seat_identities})
        yield "seats", observed_player_ids == sorted(
            printed(entry["id"]) for entry in roster
        )
        yield "result", len(doc["rewards"]) == len(roster)
        for entry in roster:
            player_id = entry["id"]
            seat, observation = self.seating[player_id]
            reported = [
                self.ending[key].get(player_id, UNREADABLE)
                for key in ("all_players_and_role", "scores")
            ]
            yield "result", reported == [observation["role"], doc["rewards"][seat]]
            yield "result", (entry["agent"]["id"], entry["agent"]["role"]) == (
                player_id,
                observation["role"],
            )
        for _, seat, action in self.moves:
            yield "action", matches_shape(
                action, {"action_type": None, "kwargs": {"actor_id": None}}
            ) and action["action_type"]
            yield "action", (seat, printed(action["kwargs"]["actor_id"])) in {
                identity[:2] for identity in seat_identities
            }
        yield "event", len(log) == len(doc["steps"]) and matches_shape(
            log, [[{"data_type": None, "json_str": None}]]
        )
        for *_, event in self.events:
            yield "event", matches_shape(event, {"event_name": None})
            if event["event_name"] == "game_start":
                yield "event", matches_shape(event, {"data": _IDENTITY_SHAPE})
                yield "event", player_identity(event["data"]) in {
                    identity[1:] for identity in seat_identities
                }

    @property
    def ending(self):
        return self.doc["info"]["GAME_END"]

    @property
    def origin(self):
        return {"source_path": self.path, "episode_id": self.doc["info"]["EpisodeId"]}

    @property
    def observations(self):
        observations = [
            (i, j, turn.get("observation") or {})
            for i, j, turn in enumerate_cells(self.doc["steps"])
        ]
        raw_observations = [
            (i, j, observation.get("raw_observation"))
            for i, j, observation in observations
        ]
        return [entry for entry in raw_observations if entry[2] is not None]

    @property
    def seating(self):
        return {
            observation["player_id"]: (seat, observation)
            for _, seat, observation in self.observations
        }

    @property
    def moves(self):
        turns = enumerate_cells(self.doc["steps"])
        return [
            (i, j, turn["action"])
            for i, j, turn in turns
            if turn.get("action") not in (None, {})
        ]

    @property
    def events(self):
        log = self.doc["info"]["MODERATOR_OBSERVATION"]
        return [
            (i, j, wrapper, strict(wrapper["json_str"]))
            for i, j, wrapper in enumerate_cells(log)
        ]

    def normalize_episodes(self):
        root_mapping = {"uuid": "id", "game_version": "version"}
        root_mapping |= {
            name: name for name in ("name", "title", "module_version", "schema_version")
        }
        game_end_mapping = {"final_day": "last_day", "final_phase": "last_phase"}
        game_end_mapping |= {
            name: name for name in ("winner_team", "terminated_with_agent_error")
        }
        yield {
            **self.origin,
            **{column: self.doc.get(key) for column, key in root_mapping.items()},
            **{
                column: self.ending.get(key) for column, key in game_end_mapping.items()
            },
            "rng_start": self.doc["configuration"].get("seed"),
            "configuration_json": printed(self.doc["configuration"]),
            "source_sha256": sha256_hex(self.content),
            "source_bytes": len(self.content),
        }

    def normalize_players(self):
        roster_by_id = {entry["id"]: entry for entry in self.ending["all_players"]}
        for player_id, (seat, observation) in self.seating.items():
            entry, reward = roster_by_id[player_id], self.doc["rewards"][seat]
            yield {
                **self.origin,
                **{key: observation[key] for key in _IDENTITY_SHAPE},
                **{
                    key: entry[key]
                    for key in ("eliminated_during_day", "eliminated_during_phase")
                },
                "seat_index": seat,
                "model_name": entry["agent"]["display_name"],
                "role_params_json": printed(entry["agent"].get("role_params", {})),
                "is_alive_final": entry["alive"],
                "score": reward if reward is None else reward * 1.0,
                "is_winner": player_id in self.ending["winner_ids"],
            }

    def normalize_actions(self):
        string_columns = [
            "actor_id",
            "phase",
            "target_id",
            "message",
            "reasoning",
            "perceived_threat_level",
            "error",
        ]
        for step, seat, action in self.moves:
            kwargs, pointers = dict(action["kwargs"]), {}
            for key in ("raw_prompt", "raw_completion"):
                is_absent = kwargs.pop(key, UNREADABLE) is UNREADABLE
                pointers[f"{key}_pointer"] = (
                    None if is_absent else f"/steps/{step}/{seat}/action/kwargs/{key}"
                )
            yield {
                **self.origin,
                **pointers,
                **{key: kwargs.get(key) for key in string_columns},
                **{
                    key: whole(kwargs.get(key))
                    for key in ("day", "prompt_tokens", "completion_tokens")
                },
                "step_index": step,
                "seat_index": seat,
                "action_type": action["action_type"],
                "reported_cost": (
                    kwargs["cost"] * 1.0
                    if type(kwargs.get("cost")) in (int, float)
                    else None
                ),
                "kwargs_json": printed(kwargs),
                "source_sha256": sha256_hex(self.content),
            }

    def normalize_events(self):
        for batch, entry, wrapper, event in self.events:
            position = {"batch_index": batch, "entry_index": entry}
            yield {
                **self.origin,
                **position,
                **event_columns(wrapper["data_type"], event),
            }

    def bronze_ingest_stream(self):
        counts = {
            "player_count": len(self.seating),
            "action_count": len(self.moves),
            "event_count": len(self.events),
        }
        yield {
            **self.origin,
            "source_sha256": sha256_hex(self.content),
            "source_bytes": len(self.content),
            **counts,
        }

    def audit_text_lookup(self):
        for step, seat, action in self.moves:
            kwargs = action["kwargs"]
            if kwargs.get("error"):
                row = {
                    **self.origin,
                    "step_index": step,
                    "seat_index": seat,
                    "error": kwargs["error"],
                }
                for kind in ("prompt", "completion"):
                    row[f"raw_{kind}"] = text = kwargs.get(f"raw_{kind}")
                    state = "null" if text is None else "text"
                    row[f"{kind}_state"] = (
                        state if f"raw_{kind}" in kwargs else "absent"
                    )
                yield row

    def observation_dedup(self):
        steps_by_observation = collections.defaultdict(list)
        for step, seat, observation in self.observations:
            steps_by_observation[
                printed(observation), observation["player_id"], seat
            ].append(step)
        for (text, player_id, seat), steps in steps_by_observation.items():
            yield {
                **self.origin,
                **{
                    "observation_sha256": sha256_hex(text),
                    "observation_bytes": size(text),
                    "player_id": player_id,
                },
                **{
                    "seat_index": seat,
                    "occurrences": len(steps),
                    "first_step": min(steps),
                    "last_step": max(steps),
                },
            }

    def player_event_views(self):
        view_steps_by_player = collections.defaultdict(
            lambda: collections.defaultdict(list)
        )
        for step, _, observation in self.observations:
            for view in observation.get("new_player_event_views") or []:
                view_steps_by_player[observation["player_id"]][
                    printed(view), view.get("day"), view.get("description")
                ].append(step)
        for player_id, steps_by_view in view_steps_by_player.items():
            for view_number, ((text, day, description), steps) in enumerate(
                steps_by_view.items(), 1
            ):
                yield {
                    **self.origin,
                    **{
                        "player_id": player_id,
                        "view_number": view_number,
                        "view_sha256": sha256_hex(text),
                        "day": day,
                    },
                    **{
                        "description": description,
                        "first_step": steps[0],
                        "occurrences": len(steps),
                    },
                }

    def seat_assignment_audit(self):
        agents_by_seat = dict(enumerate(self.doc["configuration"].get("agents") or []))
        for player in self.normalize_players():
            row = {**self.origin, "seat_index": player["seat_index"]}
            compared_fields = [
                ("id", "id", "player_id"),
                ("role", "role", "role"),
                ("model", "display_name", "model_name"),
            ]
            for name, key, column in compared_fields:
                row[column] = player[column]
                row[f"configured_{name}"] = configured = agents_by_seat.get(
                    player["seat_index"], {}
                ).get(key)
                row[f"{name}_changed"] = (
                    None
                    if None in (configured, player[column])
                    else configured != player[column]
                )
            yield row

    def source_storage_profile(self):
        observations = [observation for *_, observation in self.observations]
        actions = [action for *_, action in self.moves]
        yield {
            "source_path": self.path,
            "source_bytes": len(self.content),
            "snapshots": len(self.doc["steps"]),
            "observations": len(observations),
            "event_views": sum(
                len(observation.get("new_player_event_views") or [])
                for observation in observations
            ),
            "steps_bytes": size(printed(self.doc["steps"])),
            "observation_bytes": sum(
                size(printed(observation)) for observation in observations
            ),
            "action_bytes": sum(size(printed(action)) for action in actions),
            "prompt_bytes": sum(
                size(action["kwargs"].get("raw_prompt")) for action in actions
            ),
            "event_bytes": sum(
                size(wrapper["json_str"]) for _, _, wrapper, _ in self.events
            ),
        }


def _size_savings(events):
    bytes_before = sum(size(wrapper["json_str"]) for wrapper, _, _ in events)
    bytes_after = sum(
        size(normalized["data_json"]) + size(normalized["description"])
        for _, _, normalized in events
    )
    cleared_count = sum(
        bool(raw.get("description")) and normalized["description"] is None
        for _, raw, normalized in events
    )
    sizes = {
        "bytes_before": bytes_before,
        "bytes_after": bytes_after,
        "kept_share": bytes_after / bytes_before,
    }
    yield {"events": len(events), "descriptions_cleared": cleared_count, **sizes}


def _profile_fields(events):
    json_type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    payloads = [
        (wrapper["episode_id"], event["data"])
        for wrapper, event, _ in events
        if matches_shape(event, {"data": {}})
    ]
    episode_ids_by_field_type = collections.defaultdict(list)
    for episode_id, data in payloads:
        for field, value in data.items():
            episode_ids_by_field_type[
                field, json_type_names.get(type(value), "number")
            ].append(episode_id)
    for (field, json_type), episode_ids in episode_ids_by_field_type.items():
        yield {
            "field": field,
            "json_type": json_type,
            "events": len(episode_ids),
            "episodes": len(set(episode_ids)),
        } | {"share": len(episode_ids) / len(payloads)}
