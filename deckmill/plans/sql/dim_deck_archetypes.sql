SELECT participant_id, archetype, sub_archetype FROM described_decks WHERE archetype IS NOT NULL
