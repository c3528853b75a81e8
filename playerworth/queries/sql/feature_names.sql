-- An expression: the names of the 77 features, in the order of a scoring file's fields.
[
    'channel', 'first_player', 'country', 'day', 'pay_count_7days', 'pay_amount_7days', 'pay_amount_avg',
    'first_pay_amount', 'first_pay_day', 'iaa_income_7days', 'iaa_count_7days', 'iaa_first_day',
    'iaa_click_avg', 'login_day1', 'login_day2', 'login_day3', 'login_day4', 'login_day5', 'login_day6',
    'login_day7', 'online_time_day1', 'online_time_day2', 'online_time_day3', 'online_time_day4',
    'online_time_day5', 'online_time_day6', 'online_time_day7', 'online_time_slope', 'battle_slope',
    'quest_slope', 'iaa_click_slope', 'diamond_consume_slope', 'sapphire_consume_slope', 'max_level_slope',
    'first_online_slope', 'online_time_slope_count', 'battle_slope_count', 'quest_slope_count',
    'iaa_click_slope_count', 'diamond_consume_slope_count', 'sapphire_consume_slope_count',
    'max_level_slope_count', 'first_online_slope_count', 'battle', 'battle_real', 'battle_real_count',
    'battle_win_ratio', 'battle_real_win_ratio', 'battle_power_diff', 'battle_real_power_diff',
    'battle_ping', 'battle_rank_class', 'diamond_coin', 'diamond_turntable', 'diamond_buy_player',
    'diamond_clothes', 'diamond_limit_shop', 'diamond_daily_pass', 'diamond_player_coin',
    'diamond_battle_pass', 'diamond_evolve_shop', 'diamond_skill_slot', 'diamond_player_star',
    'diamond_monthly_card', 'diamond_battle_pass_exp', 'diamond_contract_player_shop', 'diamond_fancy',
    'diamond_clothes_status', 'diamond_sticker', 'diamond_consume', 'diamond_consume_avg',
    'sapphire_consume', 'sapphire_consume_avg', 'quest', 'level_training', 'talent_max_count', 'talent_sum'
]
