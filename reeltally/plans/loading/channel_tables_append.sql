SELECT * FROM {{loaded_channel_facts}} FULL JOIN {{loaded_channel_details}} USING (channel_id)
