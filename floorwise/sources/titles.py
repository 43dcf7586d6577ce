"""Mappings from the parameter titles used by modellers to the codes used in reports.

Only needed for databases whose dictionaries have no codes. If a database uses a different title
for a parameter, add that title and its code to the warehouse's `titles`.
"""

PREMISE_CODES = {
    "Имя": "name",
    "Назначение": "destination",
    "Вид помещения": "room_kind",
    "Категория": "category",
    "Номер квартиры": "premise_no",
    "Номер помещения квартиры": "part_no",
    "Номер помещения": "room_no",
    "Номер секции": "section_no",
    "Тип квартиры": "flat_type",
    "Тип квартиры для продаж": "sale_type",
    "Номер помещения From": "room_no_from",
    "Номер помещения To": "room_no_to",
    "Номер части помещения From": "part_no_from",
    "Номер части помещения To": "part_no_to",
    "Сторона света": "orientation",
    "Примечание": "remark",
    "Секция число": "section_int",
    "Этаж": "floor",
    "Индекс квартиры": "flat_index",
    "Позиция": "position",
    "Количество комнат": "rooms",
    "Количество комнат для продаж": "sale_rooms",
    "Площадь помещения": "part_area",
    "Площадь квартиры без коэффициентов": "full_area",
    "Площадь без летних помещений": "non_summer_area",
    "Площадь летних": "summer_area",
    "Площадь квартиры жилая": "living_area",
    "Площадь квартиры общая": "common_area",
    "Площадь балкона": "balcony_area",
    "Площадь теплой лоджии": "warm_loggia_area",
    "Площадь холодной лоджии": "cold_loggia_area",
    "Площадь террасы": "terrace_area",
    "Терраса на кровле": "has_roof_terrace",
    "Терраса на земле": "has_ground_terrace",
    "Балкон": "has_balcony",
    "Лоджия (холодная)": "has_cold_loggia",
    "Лоджия (теплая)": "has_warm_loggia",
    "Дуплекс": "has_duplex",
    "Антресоль": "has_mezzanine",
    "С цокольным этажом": "has_basement",
    "Второй свет": "has_second_light",
    "Отдельный вход": "has_own_entrance",
    "Пентхаус": "has_penthouse",
    "Свободная планировка": "has_free_plan",
    "Летняя кухня на крыше": "has_summer_kitchen",
    "На три и более сторон": "has_three_sides",
}

STRUCTURAL_CODES = {
    "Имя СК": "sk_name",
    "Материал": "material",
    "Марка": "mark",
    "Толщина": "thickness",
    "Объем": "volume",
    "Площадь": "area",
    "Длина": "length",
    "Масса": "mass",
    "Секция": "section",
    "Этаж": "floor_label",
}
